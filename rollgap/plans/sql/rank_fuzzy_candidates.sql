SELECT * FROM (
    SELECT vf_streetno, vf_zip5, p.a AS vf_street_address,
           row_number() OVER (voter ORDER BY ratio DESC, p.b DESC)::INT AS place,
           p.b AS oa_street_address, ratio AS rank_score, count(*) OVER voter AS n_candidates
    FROM candidate_pairs p JOIN key_ratios r ON r.a = p.b AND r.b = p.a
    WINDOW voter AS (PARTITION BY vf_streetno, vf_zip5, p.a)
) WHERE place <= 3 AND rank_score >= 0.6e0
