-- For each (layer, id, x, y) of probe_points, the features that hold it, by counting the edges east of it.
WITH boxes AS MATERIALIZED (
    SELECT layer, feature_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM boundary_vertices GROUP BY ALL
), near AS MATERIALIZED (
    SELECT p.*, feature_id
    FROM probe_points p JOIN boxes b ON b.layer = p.layer AND x BETWEEN west AND east AND y BETWEEN south AND north
), tests AS (
    SELECT id, feature_id,
           (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side,
           side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AS touches,
           (y1 <= y AND y < y2 AND side > 0) OR (y2 <= y AND y < y1 AND side < 0) AS crosses
    FROM near JOIN boundary_vertices USING (layer, feature_id)
    WHERE x2 IS NOT NULL AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
)
SELECT id, feature_id, bool_or(touches) AS on_border
FROM tests GROUP BY id, feature_id HAVING bool_or(touches) OR count_if(crosses) % 2 = 1
