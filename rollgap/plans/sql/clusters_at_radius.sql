WITH RECURSIVE near AS (
    SELECT a.row_id AS here, b.row_id AS there
    FROM eligible_homes a JOIN eligible_homes b ON b.x BETWEEN a.x - 101 AND a.x + 101
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 100
), counted AS (
    SELECT here AS row_id, count(*) AS n_near FROM near GROUP BY here
), links AS (
    SELECT here, there FROM near JOIN counted ON row_id = there WHERE n_near >= 10
), reached(row_id, other) AS (
    SELECT row_id, row_id FROM counted WHERE n_near >= 10
    UNION
    SELECT there, other FROM reached JOIN links ON here = row_id WHERE other < there
)
SELECT row_id, n_near, coalesce(min(other), -1) AS cluster_id FROM counted LEFT JOIN reached USING (row_id) GROUP BY ALL
