WITH tiers AS (
    SELECT record_id, row_id, 'exact' AS match_tier, oa_lon AS lon, oa_lat AS lat FROM exact_match_voters
    UNION ALL
    SELECT record_id, row_id, 'fuzzy', oa_lon, oa_lat
    FROM fuzzy_match_voters JOIN unmatched_addresses ON fuzzy_match = oa_street_address WHERE accepted
    UNION ALL
    SELECT record_id, NULL, if(has_point, 'geocoded', 'unlocated'), if(has_point, ss_lon, NULL),
           if(has_point, ss_lat, NULL)
    FROM fuzzy_match_voters JOIN refresh_geocode_cache USING (vf_street_address) WHERE NOT accepted
)
SELECT tiers.*, vf_voter_file_vanid, vf_sex, vf_age, vf_street_address, vf_multi_unit, vf_cntyvtd
FROM tiers JOIN keyed_voters USING (record_id)
