WITH streets AS (
    SELECT cntyvtd, upper(oa_street) AS street, h.oa_postcode,
           count(*) AS n_homes, avg(h.oa_lon) AS mean_lon, avg(h.oa_lat) AS mean_lat
    FROM unregistered_homes h JOIN address_points USING (row_id) GROUP BY ALL
)
SELECT cntyvtd, row_number() OVER (PARTITION BY cntyvtd ORDER BY n_homes DESC, street, oa_postcode)::INT AS place,
       * EXCLUDE (cntyvtd)
FROM streets QUALIFY place <= 5
