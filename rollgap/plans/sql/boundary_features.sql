SELECT 'zip' AS layer, zcta5ce10 AS feature_id, 4269 AS srid, geom FROM zip_areas
UNION ALL SELECT 'district', geoid, 4269, geom FROM district_areas
UNION ALL SELECT 'precinct', cntyvtd, 3081, geom FROM precinct_areas
