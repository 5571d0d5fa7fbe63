SELECT row_id, oa_postcode, sqrt((a.x - s.x) ^ 2 + (a.y - s.y) ^ 2) AS offset_m, offset_m <= 10 AS within_mask
FROM prepare_addresses
JOIN service_answers ON lookup_key = oa_street_address
JOIN projected_points a ON a.lon = oa_lon AND a.lat = oa_lat
JOIN projected_points s ON s.lon = ss_lon AND s.lat = ss_lat
