SELECT 'precinct' AS layer, record_id AS id, x, y
FROM voter_points QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY row_id) = 1
