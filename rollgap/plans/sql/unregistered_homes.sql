SELECT row_id, cntyvtd, h.* EXCLUDE (row_id) FROM eligible_homes h JOIN assign_precincts USING (row_id)
