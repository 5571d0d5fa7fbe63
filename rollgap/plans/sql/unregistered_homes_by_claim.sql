SELECT h.*, record_id AS claim_record_id, fuzzy_score AS claim_score
FROM unregistered_homes h LEFT JOIN fuzzy_match_voters ON fuzzy_match = oa_street_address
