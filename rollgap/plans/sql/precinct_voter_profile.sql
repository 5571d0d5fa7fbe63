WITH people AS (
    SELECT *, if(regexp_full_match(vf_age, '[0-9]{1,3}'), try_cast(vf_age AS DOUBLE), NULL) AS years
    FROM current_voters WHERE vf_cntyvtd IS NOT NULL
)
SELECT vf_cntyvtd, count(*) AS n_people, count(DISTINCT vf_street_address) AS n_addresses,
       count(*) FILTER (vf_sex = 'F') AS n_female, count(*) FILTER (vf_sex = 'M') AS n_male,
       count(*) FILTER (vf_multi_unit = 'y') AS n_multi_unit,
       avg(years) FILTER (years BETWEEN 18 AND 120) AS mean_age,
       median(years) FILTER (years BETWEEN 18 AND 120) AS median_age
FROM people GROUP BY vf_cntyvtd
