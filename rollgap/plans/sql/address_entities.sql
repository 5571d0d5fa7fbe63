WITH RECURSIVE places AS (
    SELECT row_id, upper(oa_street_address) AS folded, oa_number, x, y
    FROM prepare_addresses JOIN project_address_points USING (row_id)
), links AS (
    SELECT * FROM (
        SELECT a.row_id AS here, b.row_id AS there FROM places a JOIN places b USING (folded)
        UNION
        SELECT a.row_id, b.row_id FROM places a JOIN places b USING (oa_number)
        WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 10
    )
), reached(row_id, other) AS (
    SELECT row_id, row_id FROM places
    UNION
    SELECT there, other FROM reached JOIN links ON here = row_id WHERE other < there
)
SELECT *, count(*) OVER (PARTITION BY entity_id) AS entity_size
FROM (SELECT row_id, min(other) AS entity_id FROM reached GROUP BY row_id)
