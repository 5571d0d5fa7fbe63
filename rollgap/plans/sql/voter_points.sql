SELECT record_id, row_id, x, y FROM locate_voters JOIN projected_points USING (lon, lat)
