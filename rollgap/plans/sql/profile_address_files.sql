WITH judged AS (
    SELECT *, coalesce(oa_number, '') AS number, coalesce(oa_street, '') AS street,
           coalesce(abs(oa_lon) <= 180 AND abs(oa_lat) < 90, false) AS usable
    FROM address_points
)
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (number = '') AS n_no_number,
       count(*) FILTER (number = '0') AS n_zero_number,
       count(*) FILTER (number NOT IN ('', '0') AND street = '') AS n_no_street,
       count(*) FILTER (number NOT IN ('', '0') AND street != '') AS n_valid,
       count(*) FILTER (coalesce(oa_postcode, '') = '') AS n_no_postcode,
       count(*) FILTER (NOT usable) AS n_no_point,
       min(oa_lon) FILTER (usable) AS min_lon, min(oa_lat) FILTER (usable) AS min_lat,
       max(oa_lon) FILTER (usable) AS max_lon, max(oa_lat) FILTER (usable) AS max_lat
FROM judged GROUP BY source_file
