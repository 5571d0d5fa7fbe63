SELECT oa_lon AS x, oa_lat AS y, 1000 AS n_rows, 1500 AS n_cols, 1.5e0 AS sigma FROM eligible_homes
