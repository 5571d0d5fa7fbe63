-- Each leftover voter key (a) with every leftover address key (b) of its house number and ZIP.
SELECT DISTINCT vf_streetno, vf_zip5, vf_street_address AS a, oa_street_address AS b
FROM leftover_voters JOIN unmatched_addresses ON oa_number = vf_streetno AND oa_postcode = vf_zip5
