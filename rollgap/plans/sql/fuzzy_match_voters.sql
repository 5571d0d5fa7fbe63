SELECT record_id, vf_street_address, coalesce(oa_street_address, '') AS fuzzy_match, coalesce(ratio, 0) AS fuzzy_score,
       fuzzy_score >= 0.867e0 AS accepted
FROM leftover_voters
LEFT JOIN (SELECT * FROM rank_fuzzy_candidates WHERE place = 1) USING (vf_streetno, vf_zip5, vf_street_address)
LEFT JOIN key_ratios ON a = vf_street_address AND b = oa_street_address
