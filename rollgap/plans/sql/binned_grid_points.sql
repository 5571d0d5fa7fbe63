SELECT x, y, 100 AS n_rows, 100 AS n_cols, 1.3e0 AS sigma FROM eligible_homes
