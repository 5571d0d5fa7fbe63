SELECT t AS threshold_permille,
       count(*) FILTER (fuzzy_score >= t / 1000) AS n_voters,
       count(DISTINCT fuzzy_match) FILTER (fuzzy_score >= t / 1000) AS n_addresses,
       (SELECT count(*) FROM unmatched_addresses) - n_addresses AS n_voterless,
       count(DISTINCT vf_street_address) FILTER (fuzzy_score < t / 1000) AS n_geocode_keys
FROM unnest([600, 700, 750, 800, 850, 867, 900, 950, 1000]) AS swept(t) LEFT JOIN fuzzy_match_voters ON true
GROUP BY t
