SELECT 'precinct' AS layer, row_id AS id, x, y FROM project_address_points
