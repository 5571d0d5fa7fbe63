SELECT oa_street_address, min(row_id) AS kept_row_id, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT oa_unit) FILTER (oa_unit != '') AS n_units,
       sqrt((max(x) - min(x)) ^ 2 + (max(y) - min(y)) ^ 2) AS spread_m
FROM valid_addresses JOIN project_address_points USING (row_id)
GROUP BY oa_street_address HAVING count(*) > 1
