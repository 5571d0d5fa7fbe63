SELECT row_id, feature_id AS cntyvtd, x, y
FROM project_address_points JOIN ({holding_features probe_points=precinct_probes}) ON id = row_id
WHERE NOT on_border
