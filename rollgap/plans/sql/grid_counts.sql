-- The cells that hold some of binned_points, which also states the grid's size and smoothing.
WITH extent AS (
    SELECT *, min(x) OVER () AS x0, max(x) OVER () AS x1, min(y) OVER () AS y0, max(y) OVER () AS y1 FROM binned_points
), framed AS (
    SELECT *, x0 - if(x0 = x1, 0.5, 0) AS west, if(x0 = x1, 1, x1 - x0) / n_cols AS width,
              y0 - if(y0 = y1, 0.5, 0) AS south, if(y0 = y1, 1, y1 - y0) / n_rows AS height
    FROM extent
)
SELECT least(floor((y - south) / height), n_rows - 1)::INT AS grid_row,
       least(floor((x - west) / width), n_cols - 1)::INT AS grid_col,
       count(*) AS n, west, width, south, height, n_rows, n_cols, sigma
FROM framed GROUP BY ALL
