-- The default rule set, with address keys upper-cased from the start.
SELECT [['COUNTY ROAD', 'CR'], ['STATE ROAD', 'SR'], ['RANCH ROAD', 'RR'], ['HIGHWAY', 'HWY'], ['MC ', 'MC'],
        ['  ', ' '], ['  ', ' ']] AS address_rewrites,
       [['COUNTY ROAD', 'CR'], ['RANCH ROAD', 'RR'], ['STATE ROAD', 'SR'], ['HIGHWAY', 'HWY'], ['  ', ' '],
        ['MC ', 'MC']] AS voter_rewrites,
       true AS repaired_postcode,
       true AS fold_case
