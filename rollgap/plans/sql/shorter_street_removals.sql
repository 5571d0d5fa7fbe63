SELECT a.row_id, oa_number, oa_postcode, a.oa_street, b.row_id AS kept_row_id, b.oa_street AS kept_street,
       substr(b.oa_street, length(b.oa_street) - length(a.oa_street), 1) = ' ' AS whole_words
FROM distinct_addresses a JOIN distinct_addresses b USING (oa_number, oa_postcode)
WHERE ends_with(b.oa_street, a.oa_street) AND a.oa_street != b.oa_street
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY length(b.oa_street) DESC, b.row_id) = 1
