-- Every vertex of every layer, with the one after it in its ring.
WITH polygons AS (
    SELECT layer, feature_id, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS polygon FROM boundary_features
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring FROM polygons
), points AS (
    SELECT * EXCLUDE (ring), unnest(ring) AS here, unnest(ring[2:]) AS there FROM rings
)
SELECT * EXCLUDE (here, there), here.x AS x1, here.y AS y1, there.x AS x2, there.y AS y2 FROM points
