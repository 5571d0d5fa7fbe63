SELECT metres, count(*) FILTER (voter_distance <= metres) AS n_masked,
       count(*) FILTER (voter_distance > metres AND NOT unfit) AS n_homes
FROM unnest([5, 10, 15, 20, 30, 50, 100]) AS swept(metres) LEFT JOIN voterless_addresses ON true
GROUP BY metres
