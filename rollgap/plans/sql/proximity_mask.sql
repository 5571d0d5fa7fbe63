SELECT row_id, oa_street_address, (voter_distance <= 10)::INT AS join_mask FROM voterless_addresses
