WITH found AS ({blurred_counts binned_points=binned_grid_points}), cells AS (
    SELECT grid_row, grid_col, coalesce(n, 0) AS n, coalesce(density, 0) AS density
    FROM (SELECT (i // 100)::INT AS grid_row, (i % 100)::INT AS grid_col FROM range(10000) AS numbers(i))
    LEFT JOIN found USING (grid_row, grid_col)
    WHERE EXISTS (SELECT 1 FROM found)
)
SELECT *,
       coalesce((density - min(density) OVER ()) / nullif(max(density) OVER () - min(density) OVER (), 0), 0) AS scaled
FROM cells
