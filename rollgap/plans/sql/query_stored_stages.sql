WITH streets AS (
    SELECT row_id, oa_postcode, x, y,
           list_reduce([[upper(oa_street)]] || address_rewrites, lambda k, r: [replace(k[1], r[1], r[2])])[1] AS street
    FROM selected_addresses JOIN project_address_points USING (row_id) JOIN key_rules ON true
)
SELECT oa_postcode, street, count(DISTINCT row_id) AS n_addresses, count(DISTINCT vf_voter_file_vanid) AS n_people,
       count(DISTINCT row_id) FILTER (row_id IN (SELECT row_id FROM unregistered_homes)) AS n_unregistered,
       min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM streets LEFT JOIN locate_voters USING (row_id)
GROUP BY oa_postcode, street
