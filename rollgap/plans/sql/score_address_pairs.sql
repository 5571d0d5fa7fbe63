WITH ratios AS ({key_ratios text_pairs=labelled_pairs})
SELECT review_id, back.ratio AS rank_score, forth.ratio AS fuzzy_score,
       rank_score >= 0.6e0 AND fuzzy_score >= 0.867e0 AS accepted
FROM match_reviews
JOIN ratios back ON back.a = address_key AND back.b = voter_key
JOIN ratios forth ON forth.a = voter_key AND forth.b = address_key
