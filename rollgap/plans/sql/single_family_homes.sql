SELECT row_id, cntyvtd, oa_street_address, oa_lon, oa_lat
FROM unregistered_homes
WHERE oa_street_address NOT IN (SELECT oa_street_address FROM valid_addresses WHERE oa_unit != '')
