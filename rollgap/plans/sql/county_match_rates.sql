SELECT vf_countyname, vf_multi_unit, count(*) AS n_voters,
       count(*) FILTER (match_tier = 'exact') AS n_exact, count(*) FILTER (match_tier = 'fuzzy') AS n_fuzzy,
       count(*) FILTER (match_tier = 'geocoded') AS n_geocoded,
       count(*) FILTER (match_tier = 'unlocated') AS n_unlocated,
       (n_exact + n_fuzzy) / n_voters AS matched_share
FROM keyed_voters JOIN (SELECT DISTINCT record_id, match_tier FROM locate_voters) USING (record_id)
GROUP BY vf_countyname, vf_multi_unit
