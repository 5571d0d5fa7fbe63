SELECT row_id, source_file, CASE
    WHEN row_id NOT IN (SELECT row_id FROM valid_addresses) THEN 'invalid'
    WHEN row_id NOT IN (SELECT row_id FROM distinct_addresses) THEN 'duplicate'
    WHEN row_id NOT IN (SELECT row_id FROM prepare_addresses) THEN 'shorter_street'
    WHEN row_id NOT IN (SELECT row_id FROM selected_addresses) THEN 'outside_districts'
    WHEN row_id IN (SELECT row_id FROM exact_match_voters) THEN 'exact_match'
    WHEN voter_distance IS NULL THEN 'fuzzy_match'
    WHEN voter_distance <= 10 THEN 'near_voter'
    WHEN residential != 'Residential' THEN 'not_residential'
    WHEN active = 'N' THEN 'inactive'
    WHEN vacant = 'Y' THEN 'vacant'
    WHEN row_id NOT IN (SELECT row_id FROM unregistered_homes) THEN 'no_precinct'
    ELSE 'unregistered'
END AS outcome
FROM address_points LEFT JOIN voterless_addresses USING (row_id)
