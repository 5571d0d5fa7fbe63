SELECT record_id, row_id, vf_voter_file_vanid, vf_street_address, oa_street_address, oa_lon, oa_lat
FROM keyed_voters JOIN selected_addresses ON vf_street_address = upper(oa_street_address)
