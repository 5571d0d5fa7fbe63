SELECT row_id, oa_street_address, oa_postcode, oa_lon, oa_lat, x, y, residential, vacant, active
FROM voterless_addresses WHERE voter_distance > 10 AND NOT unfit
