SELECT row_id, oa_street_address, oa_number, oa_street, oa_postcode, oa_lon, oa_lat
FROM distinct_addresses ANTI JOIN shorter_street_removals USING (row_id)
