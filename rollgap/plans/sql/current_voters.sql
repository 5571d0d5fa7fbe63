SELECT *, count(*) OVER (PARTITION BY vf_voter_file_vanid) AS n_records
FROM keyed_voters
QUALIFY row_number() OVER (PARTITION BY vf_voter_file_vanid ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
