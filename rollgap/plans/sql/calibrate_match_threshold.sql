WITH judged AS (
    SELECT t::INT AS threshold_permille, is_same, rank_score >= 0.6e0 AND fuzzy_score >= t / 1000 AS passes
    FROM range(600, 1001) AS swept(t)
    LEFT JOIN (SELECT * FROM score_address_pairs JOIN match_reviews USING (review_id)) ON true
), rated AS (
    SELECT threshold_permille, count(*) FILTER (passes AND is_same) AS tp,
           count(*) FILTER (passes AND NOT is_same) AS fp,
           count(*) FILTER (is_same AND NOT passes) AS fn, tp / nullif(tp + fp, 0) AS match_precision,
           tp / nullif(tp + fn, 0) AS match_recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM judged GROUP BY threshold_permille
)
SELECT *, f1 IS NOT NULL AND row_number() OVER (ORDER BY f1 DESC NULLS LAST, threshold_permille DESC) = 1 AS is_best
FROM rated
