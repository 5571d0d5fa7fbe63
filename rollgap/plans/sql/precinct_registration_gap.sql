WITH held AS (
    SELECT cntyvtd, row_id NOT IN (SELECT row_id FROM voterless_addresses) AS has_voter
    FROM selected_addresses JOIN assign_precincts USING (row_id)
), counted AS (
    SELECT cntyvtd,
           (SELECT count(*) FROM held h WHERE h.cntyvtd = p.cntyvtd) AS n_addresses,
           (SELECT count(*) FROM held h WHERE h.cntyvtd = p.cntyvtd AND has_voter) AS n_matched,
           (SELECT count(*) FROM unregistered_homes h WHERE h.cntyvtd = p.cntyvtd) AS n_unregistered,
           (SELECT count(DISTINCT vf_voter_file_vanid) FROM keyed_voters WHERE vf_cntyvtd = p.cntyvtd) AS n_voters
    FROM precinct_areas p
)
SELECT *, n_unregistered / nullif(n_addresses, 0) AS unregistered_share,
       rank() OVER (ORDER BY n_unregistered DESC) AS place
FROM counted
