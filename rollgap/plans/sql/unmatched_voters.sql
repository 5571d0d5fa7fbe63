SELECT record_id, vf_voter_file_vanid, vf_street_address, CASE
    WHEN vf_streetno = '' OR vf_streetname = '' OR vf_zip5 = '' THEN 'incomplete'
    WHEN vf_street_address IN (
        SELECT upper(oa_street_address) FROM prepare_addresses ANTI JOIN selected_addresses USING (row_id)
    ) THEN 'outside_districts'
    WHEN vf_zip5 NOT IN (SELECT oa_postcode FROM selected_addresses) THEN 'unknown_zip'
    WHEN NOT EXISTS (
        SELECT 1 FROM selected_addresses WHERE oa_postcode = vf_zip5 AND oa_number = vf_streetno
    ) THEN 'unknown_number'
    ELSE 'other_street'
END AS reason
FROM leftover_voters
