SELECT row_id, x, y FROM address_points LEFT JOIN projected_points ON lon = oa_lon AND lat = oa_lat
