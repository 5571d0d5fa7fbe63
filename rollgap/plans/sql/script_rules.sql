-- The rule set that keys an address before its postcode is repaired.
SELECT [['COUNTY ROAD', 'CR'], ['STATE ROAD', 'SR'], ['RANCH ROAD', 'RR'], ['MC ', 'MC'], ['  ', ' ']]
       AS address_rewrites,
       address_rewrites AS voter_rewrites,
       false AS repaired_postcode,
       false AS fold_case
