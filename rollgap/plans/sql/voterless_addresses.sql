-- The addresses without a matched voter, with their status and the distance to a voter if one is close.
WITH voterless AS (
    SELECT a.*, x, y, residential, vacant, active
    FROM unmatched_addresses a
    JOIN fuzzy_claims c ON c.row_id = a.row_id AND n_accepted = 0
    JOIN project_address_points p ON p.row_id = a.row_id
    JOIN refresh_validation_cache v ON v.oa_street_address = a.oa_street_address
), gaps AS (
    SELECT a.row_id, min(sqrt((a.x - v.x) ^ 2 + (a.y - v.y) ^ 2)) AS gap
    FROM voterless a JOIN voter_points v ON v.x BETWEEN a.x - 101 AND a.x + 101
    GROUP BY a.row_id
)
SELECT voterless.*, coalesce(gap, 'infinity'::DOUBLE) AS voter_distance,
       coalesce(residential != 'Residential' OR active = 'N' OR vacant = 'Y', false) AS unfit
FROM voterless LEFT JOIN gaps USING (row_id)
