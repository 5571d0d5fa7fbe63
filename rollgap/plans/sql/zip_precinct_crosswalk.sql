SELECT oa_postcode, cntyvtd, count(*) AS n_addresses,
       count(*) / sum(count(*)) OVER (PARTITION BY oa_postcode) AS share_of_zip,
       count(*) / sum(count(*)) OVER (PARTITION BY cntyvtd) AS share_of_precinct
FROM prepare_addresses JOIN assign_precincts USING (row_id)
GROUP BY oa_postcode, cntyvtd
