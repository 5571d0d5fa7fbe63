WITH doors AS (
    SELECT row_id, cntyvtd, h.oa_postcode, upper(oa_street) AS street, regexp_extract(oa_number, '^[0-9]*') AS digits,
           if(length(digits) BETWEEN 1 AND 18, digits, NULL)::BIGINT AS house_no, h.oa_street_address
    FROM unregistered_homes h JOIN prepare_addresses USING (row_id)
), listed AS (
    SELECT *, row_number() OVER (ORDER BY cntyvtd, oa_postcode, street, house_no NULLS LAST, row_id) - 1 AS list_index
    FROM doors
)
SELECT row_id, cntyvtd, list_index, list_index // 1000 AS page_no, oa_postcode, street, house_no, oa_street_address
FROM listed
