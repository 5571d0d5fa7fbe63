-- Each usable (lon, lat) of degree_points with its (x, y) on the state grid.
SELECT lon, lat, 1e6 + rho * sin(theta) AS x, 1e6 + rho0 - rho * cos(theta) AS y
FROM (
    SELECT lon, lat, rho0,
           radians(lat) AS phi,
           af * (tan(pi() / 4 - phi / 2) / ((1 - e * sin(phi)) / (1 + e * sin(phi))) ^ (e / 2)) ^ n AS rho,
           n * radians(if(lon > 80, lon - 360, lon) + 100) AS theta
    FROM (SELECT DISTINCT lon, lat FROM degree_points WHERE abs(lon) <= 180 AND abs(lat) < 90)
    JOIN conic_constants ON true
)
