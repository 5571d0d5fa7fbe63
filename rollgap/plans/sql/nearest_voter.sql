WITH pairs AS NOT MATERIALIZED (
    SELECT h.row_id, record_id, sqrt((h.x - v.x) * (h.x - v.x) + (h.y - v.y) * (h.y - v.y)) AS distance_m
    FROM eligible_homes h JOIN voter_points v ON true
), closest AS (
    SELECT row_id, min(record_id) AS record_id, distance_m
    FROM pairs SEMI JOIN (SELECT row_id, min(distance_m) AS distance_m FROM pairs GROUP BY row_id)
    USING (row_id, distance_m)
    GROUP BY ALL
)
SELECT row_id, record_id, distance_m FROM eligible_homes LEFT JOIN closest USING (row_id)
