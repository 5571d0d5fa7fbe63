-- The vertices of all layers on the state grid, each with the one after it.
WITH grid AS ({projected_points degree_points=boundary_degrees})
SELECT * FROM boundary_vertices WHERE layer = 'precinct'
UNION ALL
SELECT v.* REPLACE (p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2)
FROM boundary_vertices v
JOIN grid p ON p.lon = x1 AND p.lat = y1
LEFT JOIN grid q ON q.lon = x2 AND q.lat = y2
WHERE layer != 'precinct'
