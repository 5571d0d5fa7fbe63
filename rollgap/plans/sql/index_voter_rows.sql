SELECT record_id, source_file, row_number() OVER (PARTITION BY source_file ORDER BY record_id) - 1 AS row_index,
       row_index // 1000 AS slice_no
FROM voter_records
