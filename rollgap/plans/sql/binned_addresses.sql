SELECT oa_lon AS x, oa_lat AS y, 1000 AS n_rows, 1500 AS n_cols, 0 AS sigma
FROM address_points SEMI JOIN clip_to_districts USING (row_id)
