SELECT count(*) AS n_rows, count(DISTINCT record_id) AS n_voters,
       count(DISTINCT record_id) FILTER (match_tier = 'exact') AS n_exact,
       count(DISTINCT record_id) FILTER (match_tier = 'fuzzy') AS n_fuzzy,
       count(DISTINCT record_id) FILTER (match_tier = 'geocoded') AS n_geocoded,
       count(DISTINCT record_id) FILTER (match_tier = 'unlocated') AS n_unlocated,
       count(DISTINCT vf_street_address) AS n_voter_addresses,
       (SELECT count(*) FROM proximity_mask) AS n_voterless,
       (SELECT count(*) FROM proximity_mask WHERE join_mask = 1) AS n_masked
FROM locate_voters
