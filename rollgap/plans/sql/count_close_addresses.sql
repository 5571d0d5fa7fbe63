WITH points AS (
    SELECT row_id, x, y, oa_lon, oa_lat
    FROM project_address_points JOIN address_points USING (row_id) WHERE x IS NOT NULL
)
SELECT a.row_id, count(*) - 1 AS n_within,
       count(*) FILTER (a.oa_lon = b.oa_lon AND a.oa_lat = b.oa_lat) - 1 AS n_same_point
FROM points a JOIN points b ON b.x BETWEEN a.x - 11 AND a.x + 11
WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 10
GROUP BY a.row_id
