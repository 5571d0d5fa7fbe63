SELECT DISTINCT *, false AS looked_up FROM validation_cache
UNION ALL
SELECT s.*, true FROM service_answers s JOIN pending_lookups USING (lookup_key) WHERE kind = 'validate'
