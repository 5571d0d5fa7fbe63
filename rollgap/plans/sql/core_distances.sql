WITH points AS (
    SELECT row_id, oa_lon AS x, oa_lat AS y FROM address_points WHERE abs(oa_lon) <= 180 AND abs(oa_lat) < 90
)
SELECT a.row_id, sqrt(min((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y), 10)[10]) AS core_distance
FROM points a JOIN points b ON true
GROUP BY a.row_id
