SELECT row_id, cntyvtd, d.oa_street_address AS default_key, f.oa_street_address AS folded_key,
       CASE WHEN folded_key IS NULL THEN 'default' WHEN default_key IS NULL THEN 'folded' ELSE 'both' END AS found_by
FROM unregistered_homes d FULL JOIN ({unregistered_homes key_rules=folded_rules}) f USING (row_id, cntyvtd)
