SELECT * EXCLUDE (looked_up), coalesce(abs(ss_lon) <= 180 AND abs(ss_lat) < 90, false) AS has_point, looked_up
FROM (
    SELECT DISTINCT *, false AS looked_up FROM geocode_cache
    UNION ALL
    SELECT s.* EXCLUDE (active), true
    FROM service_answers s JOIN pending_lookups USING (lookup_key) WHERE kind = 'geocode'
)
