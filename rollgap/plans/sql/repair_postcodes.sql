SELECT *, CASE
    WHEN n_areas = 0 THEN 'outside'
    WHEN old_postcode = new_postcode THEN 'confirmed'
    WHEN old_postcode = '' THEN 'filled'
    ELSE 'replaced'
END AS outcome
FROM (
    SELECT row_id, coalesce(oa_postcode, '') AS old_postcode,
           coalesce(min(feature_id), oa_postcode, '') AS new_postcode,
           count(feature_id)::INT AS n_areas
    FROM address_points LEFT JOIN ({holding_features probe_points=zip_probes}) ON id = row_id
    GROUP BY row_id, oa_postcode
)
