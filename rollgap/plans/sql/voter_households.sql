SELECT vf_street_address, count(*) AS n_records, count(DISTINCT vf_voter_file_vanid) AS n_people,
       count(DISTINCT vf_aptno) FILTER (vf_aptno != '') AS n_units, max(vf_multi_unit) = 'y' AS multi_unit
FROM keyed_voters GROUP BY vf_street_address
