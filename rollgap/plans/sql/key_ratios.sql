-- The Ratcliff-Obershelp ratio of each (a, b) of text_pairs, in both directions.
WITH RECURSIVE pieces(a, b, rest_a, rest_b, matched) AS (
    SELECT a, b, a, b, 0::BIGINT FROM (SELECT a, b FROM text_pairs UNION SELECT b, a FROM text_pairs)
    UNION ALL
    SELECT a, b,
           unnest([left(rest_a, best[2] - 1), substr(rest_a, best[2] - best[1])]),
           unnest([left(rest_b, found - 1), substr(rest_b, found - best[1])]),
           unnest([-best[1], 0])
    FROM (
        SELECT *, instr(rest_b, substr(rest_a, best[2], -best[1])) AS found
        FROM (
            SELECT *, list_min([
                [-len([
                    k FOR k IN generate_series(1, least(length(rest_a) - i + 1, length(rest_b)))
                    IF contains(rest_b, substr(rest_a, i, k))
                ]), i]
                FOR i IN range(1, length(rest_a) + 1)
            ]) AS best
            FROM pieces WHERE rest_a != '' AND rest_b != ''
        ) WHERE best[1] < 0
    )
)
SELECT a, b, if(a || b = '', 1, 2 * sum(matched)::DOUBLE / length(a || b)) AS ratio FROM pieces GROUP BY a, b
