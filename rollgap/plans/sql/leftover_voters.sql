SELECT * FROM keyed_voters ANTI JOIN exact_match_voters USING (record_id)
