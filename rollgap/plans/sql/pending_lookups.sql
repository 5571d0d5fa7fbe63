WITH waiting AS (
    SELECT 'validate' AS kind, oa_street_address AS lookup_key
    FROM unmatched_addresses ANTI JOIN validation_cache USING (oa_street_address)
    UNION ALL
    SELECT 'geocode', vf_street_address
    FROM fuzzy_match_voters ANTI JOIN geocode_cache USING (vf_street_address) WHERE NOT accepted
)
SELECT kind, lookup_key, left(lookup_key, greatest(length(lookup_key) - 6, 0)) AS street,
       right(lookup_key, 5) AS zipcode,
       count(*) AS n_waiting
FROM waiting GROUP BY kind, lookup_key
