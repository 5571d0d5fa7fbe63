SELECT row_id, cntyvtd, d.oa_street_address AS default_key, s.oa_street_address AS script_key,
       CASE WHEN script_key IS NULL THEN 'default' WHEN default_key IS NULL THEN 'script' ELSE 'both' END AS found_by
FROM unregistered_homes d FULL JOIN ({unregistered_homes key_rules=script_rules}) s USING (row_id, cntyvtd)
