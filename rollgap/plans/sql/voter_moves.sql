SELECT record_id, vf_voter_file_vanid, lag(vf_street_address) OVER history AS old_key, vf_street_address AS new_key,
       updated_at, lag(source_file) OVER history != source_file AS changed_file
FROM keyed_voters
WINDOW history AS (PARTITION BY vf_voter_file_vanid ORDER BY updated_at NULLS FIRST, record_id)
QUALIFY old_key != new_key
