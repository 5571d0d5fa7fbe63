SELECT * FROM prepare_addresses SEMI JOIN clip_to_districts USING (row_id)
