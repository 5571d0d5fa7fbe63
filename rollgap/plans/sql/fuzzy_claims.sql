SELECT row_id, oa_street_address, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected,
       count(DISTINCT vf_street_address) AS n_spellings, max(fuzzy_score) AS best_score
FROM unmatched_addresses LEFT JOIN fuzzy_match_voters ON fuzzy_match = oa_street_address
GROUP BY ALL
