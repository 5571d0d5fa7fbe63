WITH rings AS (
    SELECT layer, feature_id, polygon_no, ring_no, min(x1) AS west, min(y1) AS south, max(x1) AS east, max(y1) AS north,
           abs(fsum((x2 - x1) * (y1 + y2))) / 2 AS area, sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS border
    FROM grid_edges GROUP BY ALL
)
SELECT layer, feature_id, min(west) AS min_x, min(south) AS min_y, max(east) AS max_x, max(north) AS max_y,
       sum(if(ring_no = 1, area, -area)) AS area_m2, sum(border) AS border_m
FROM rings GROUP BY ALL
