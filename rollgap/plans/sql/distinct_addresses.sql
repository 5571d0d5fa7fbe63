SELECT * FROM valid_addresses QUALIFY row_id = min(row_id) OVER (PARTITION BY oa_street_address)
