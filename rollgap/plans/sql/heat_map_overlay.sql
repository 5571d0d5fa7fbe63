WITH cells AS (
    SELECT *, least(floor(256 * density), 255)::INT AS colour_index, colour_index / 255 AS v
    FROM unregistered_heat_map JOIN (SELECT DISTINCT west AS x0, width, south AS y0, height FROM grid_counts) ON true
)
SELECT 999 - grid_row AS image_row, grid_col AS image_col,
       x0 + grid_col * width AS west, x0 + (grid_col + 1) * width AS east,
       y0 + grid_row * height AS south, y0 + (grid_row + 1) * height AS north, colour_index,
       greatest(0, least((v - 0.35) / 0.31, 1, 1 - (v - 0.89) / 0.22)) AS red,
       greatest(0, least((v - 0.125) / 0.25, 1, (0.91 - v) / 0.27)) AS green,
       greatest(0, least(0.5 + v / 0.22, 1, (0.65 - v) / 0.31)) AS blue, 1e0 AS alpha
FROM cells
