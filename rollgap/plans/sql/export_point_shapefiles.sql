WITH texts AS (
    SELECT row_id, oa_lon, oa_lat, abs(oa_lon) <= 180 AND abs(oa_lat) < 90 AS usable, [
        rtrim(left(t, len([n FOR n IN range(1, least(length(t), 254) + 1) IF strlen(left(t, n)) <= 254])), ' ')
        FOR t IN [coalesce(given, '') FOR given IN [oa_number, oa_street, oa_unit, oa_postcode]]
    ] AS cut
    FROM address_points
)
SELECT row_id, if(usable, oa_lon, NULL) AS lon, if(usable, oa_lat, NULL) AS lat,
       cut[1] AS oa_number, cut[2] AS oa_street, cut[3] AS oa_unit, cut[4] AS oa_postcod
FROM texts
