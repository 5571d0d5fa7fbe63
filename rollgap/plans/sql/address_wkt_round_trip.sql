WITH written AS (
    SELECT row_id, if(isfinite(oa_lon + oa_lat), [oa_lon::VARCHAR, oa_lat::VARCHAR], NULL) AS texts
    FROM address_points
)
SELECT row_id, 4326 AS srid, 'POINT (' || texts[1] || ' ' || texts[2] || ')' AS wkt,
       texts[1]::DOUBLE AS lon, texts[2]::DOUBLE AS lat
FROM written
