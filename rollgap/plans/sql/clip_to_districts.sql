SELECT row_id, feature_id AS geoid, oa_lon, oa_lat
FROM address_points JOIN ({holding_features probe_points=district_probes}) ON id = row_id
WHERE feature_id IN ('4810', '4821', '4825')
