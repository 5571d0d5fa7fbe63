-- The postal directory's answer for every key that some job may ask about.
WITH asked AS (
    SELECT oa_street_address AS lookup_key FROM prepare_addresses
    UNION SELECT oa_street_address FROM validation_cache
    UNION SELECT vf_street_address FROM keyed_voters
)
SELECT lookup_key, if(entry_id IS NULL, 'invalid', residential) AS residential, vacant, active, ss_lon, ss_lat
FROM asked LEFT JOIN postal_directory
    ON street = upper(left(lookup_key, greatest(length(lookup_key) - 6, 0))) AND zipcode = right(lookup_key, 5)
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY candidate_index, entry_id) = 1
