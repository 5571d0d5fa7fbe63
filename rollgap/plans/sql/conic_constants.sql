-- Snyder's constants for SRID 3081.
SELECT sqrt(2 / 298.257222101e0 - 1 / 298.257222101e0 ^ 2) AS e,
       [radians(27 + 25 / 60), radians(34 + 55 / 60), radians(31 + 10 / 60)] AS angles,
       [cos(p) / sqrt(1 - (e * sin(p)) ^ 2) FOR p IN angles] AS m,
       [tan(pi() / 4 - p / 2) / ((1 - e * sin(p)) / (1 + e * sin(p))) ^ (e / 2) FOR p IN angles] AS t,
       ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n,
       6378137 * m[1] / (n * t[1] ^ n) AS af,
       af * t[3] ^ n AS rho0
