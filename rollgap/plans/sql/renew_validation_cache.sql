WITH compared AS (
    SELECT DISTINCT c AS cached, s AS fresh,
           [c.residential, c.vacant, c.active] IS DISTINCT FROM [s.residential, s.vacant, s.active] AS changed
    FROM validation_cache c JOIN service_answers s ON lookup_key = oa_street_address
)
SELECT cached.*, changed FROM compared WHERE NOT changed
UNION ALL
SELECT fresh.*, changed FROM compared WHERE changed
