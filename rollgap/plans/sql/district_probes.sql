SELECT 'district' AS layer, row_id AS id, oa_lon AS x, oa_lat AS y FROM address_points
