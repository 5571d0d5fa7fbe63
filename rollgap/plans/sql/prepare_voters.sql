SELECT record_id, vf_voter_file_vanid, vf_street_address, vf_street_address_no_prefix, vf_street_address_no_type,
       'y' AS vf_residential, vf_multi_unit, vf_cntyvtd
FROM keyed_voters
