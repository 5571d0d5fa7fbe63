WITH written AS (
    SELECT *, flatten(flatten(geom)) AS points, [
        '(' || array_to_string([
            '(' || array_to_string([printf('%.7f %.7f', p.x, p.y) FOR p IN ring], ', ') || ')' FOR ring IN polygon
        ], ', ') || ')' FOR polygon IN geom
    ] AS polygons
    FROM boundary_features
), rounded AS (
    SELECT *, [printf('%.7f', p.x)::DOUBLE FOR p IN points] AS xs, [printf('%.7f', p.y)::DOUBLE FOR p IN points] AS ys
    FROM written
)
SELECT layer, feature_id, srid,
       if(len(geom) = 1, 'POLYGON ' || polygons[1], 'MULTIPOLYGON (' || array_to_string(polygons, ', ') || ')') AS wkt,
       len(points)::INT AS n_vertices,
       list_min(xs) AS min_x, list_min(ys) AS min_y, list_max(xs) AS max_x, list_max(ys) AS max_y
FROM rounded
