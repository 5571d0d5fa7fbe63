SELECT * FROM selected_addresses ANTI JOIN exact_match_voters USING (row_id)
