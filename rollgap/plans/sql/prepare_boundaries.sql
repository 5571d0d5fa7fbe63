WITH unprojected AS (
    SELECT v.* EXCLUDE (x2, y2), e,
           (sqrt((x1 - 1e6) ^ 2 + (rho0 - y1 + 1e6) ^ 2) / af) ^ (1 / n) AS tangent,
           degrees(atan2(x1 - 1e6, rho0 - y1 + 1e6) / n) - 100 AS conic_lon
    FROM boundary_vertices v JOIN conic_constants ON true
), in_degrees AS (
    SELECT *,
           if(layer = 'precinct', conic_lon, x1) AS lon,
           if(layer = 'precinct', degrees(list_reduce(
               range(12)::DOUBLE[],
               lambda phi, step: pi() / 2 - 2 * atan(tangent * ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2))
           )), y1) AS lat
    FROM unprojected
)
SELECT layer, feature_id, 4326 AS srid, if(max(polygon_no) = 1, 'polygon', 'multipolygon') AS kind,
       (count(DISTINCT (polygon_no, ring_no)) - max(polygon_no))::INT AS n_holes, count(*)::INT AS n_vertices,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM in_degrees GROUP BY layer, feature_id
