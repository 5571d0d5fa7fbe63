WITH spelled AS (
    SELECT a.* REPLACE (new_postcode AS oa_postcode), address_rewrites, fold_case,
           oa_number || ' ' || oa_street || ' ' || if(repaired_postcode, new_postcode, old_postcode) AS spelling
    FROM address_points a JOIN repair_postcodes USING (row_id) JOIN key_rules ON true
    WHERE oa_number NOT IN ('', '0') AND oa_street != ''
)
SELECT * EXCLUDE (address_rewrites, fold_case, spelling), list_reduce(
    [[if(fold_case, upper(spelling), spelling)]] || address_rewrites, lambda k, r: [replace(k[1], r[1], r[2])]
)[1] AS oa_street_address
FROM spelled
