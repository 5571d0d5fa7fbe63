WITH pairs AS (
    SELECT regexp_extract_all(vf_street_address, '[^ ]+') AS v, regexp_extract_all(folded, '[^ ]+') AS a, count(*) AS n
    FROM (SELECT *, upper(fuzzy_match) AS folded FROM fuzzy_match_voters WHERE accepted)
    GROUP BY vf_street_address, folded
), compared AS (
    SELECT *, [i FOR i IN range(1, len(v) + 1) IF v[i] != a[i]] AS places FROM pairs WHERE len(v) = len(a)
)
SELECT v[places[1]] AS voter_word, a[places[1]] AS address_word, count(*) AS n_pairs, sum(n)::BIGINT AS n_voters
FROM compared WHERE len(places) = 1 GROUP BY ALL
