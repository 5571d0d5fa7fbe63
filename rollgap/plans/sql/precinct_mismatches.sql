SELECT record_id, match_tier, vf_cntyvtd, min(feature_id) AS found_cntyvtd,
       vf_cntyvtd IN (SELECT cntyvtd FROM precinct_areas) AS stated_exists
FROM locate_voters JOIN ({holding_features probe_points=voter_probes}) ON id = record_id
WHERE vf_cntyvtd IS NOT NULL AND NOT on_border
GROUP BY record_id, match_tier, vf_cntyvtd HAVING bool_and(feature_id != vf_cntyvtd)
