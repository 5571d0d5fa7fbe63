SELECT COLUMNS('^vf_'), count(*) AS n_records, count(DISTINCT source_file) AS n_files FROM filled_voters GROUP BY ALL
