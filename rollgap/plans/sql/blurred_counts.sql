-- Every cell is the weighted sum of the cells around it; a position beyond the grid reads the edge cell.
WITH offsets AS (
    SELECT *, unnest(generate_series(-floor(4 * sigma + 0.5)::INT, floor(4 * sigma + 0.5)::INT)) AS d
    FROM (SELECT DISTINCT n_rows, n_cols, sigma FROM grid_counts)
), weights AS (
    SELECT *, exp(-d * d / (2 * sigma * sigma)) / sum(exp(-d * d / (2 * sigma * sigma))) OVER () AS w FROM offsets
), along_rows AS (
    SELECT *, unnest(range(n_rows)) AS target FROM weights
), along_cols AS (
    SELECT *, unnest(range(n_cols)) AS target FROM weights
), blurred AS (
    SELECT r.target::INT AS grid_row, c.target::INT AS grid_col, sum(ln(g.n) * r.w * c.w) AS density
    FROM grid_counts g
    JOIN along_rows r ON g.grid_row = least(greatest(r.target + r.d, 0), r.n_rows - 1)
    JOIN along_cols c ON g.grid_col = least(greatest(c.target + c.d, 0), c.n_cols - 1)
    GROUP BY r.target, c.target
)
SELECT grid_row, grid_col, coalesce(n, 0) AS n, density FROM blurred LEFT JOIN grid_counts USING (grid_row, grid_col)
