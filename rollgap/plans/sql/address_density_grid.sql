SELECT grid_row, grid_col, n, ln(n) AS log_n, g.west + grid_col * width AS west, g.south + grid_row * height AS south
FROM ({grid_counts binned_points=binned_addresses}) g
