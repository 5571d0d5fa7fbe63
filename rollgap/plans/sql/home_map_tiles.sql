SELECT zoom, floor(2 ^ zoom * (oa_lon + 180) / 360)::INT AS tile_x,
       floor(2 ^ zoom * (1 - asinh(tan(radians(oa_lat))) / pi()) / 2)::INT AS tile_y,
       count(*) AS n_homes, avg(oa_lon) AS mean_lon, avg(oa_lat) AS mean_lat
FROM (SELECT *, unnest(range(7, 17))::INT AS zoom FROM eligible_homes)
GROUP BY ALL
