WITH boxes AS (
    SELECT feature_id AS geoid, min(x1) AS min_lon, min(y1) AS min_lat, max(x1) AS max_lon, max(y1) AS max_lat
    FROM boundary_vertices WHERE layer = 'district' GROUP BY ALL
), points AS (
    SELECT * FROM address_points WHERE abs(oa_lon) <= 180 AND abs(oa_lat) < 90
)
SELECT boxes.*, count(row_id) AS n_points
FROM boxes LEFT JOIN points ON oa_lon BETWEEN min_lon AND max_lon AND oa_lat BETWEEN min_lat AND max_lat
GROUP BY ALL
