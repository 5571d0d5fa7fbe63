-- The voter records with '' for missing text.
SELECT record_id, source_file, coalesce(COLUMNS('^(vf_.*)'), '') AS '\1', updated_at FROM voter_records
