WITH tried AS (
    SELECT record_id, voter_rewrites, unnest(['no_prefix', 'no_type']) AS key_used,
           unnest([vf_street_address_no_prefix, vf_street_address_no_type]) AS spelling
    FROM leftover_voters JOIN key_rules ON true
)
SELECT record_id, row_id, oa_street_address, key_used
FROM tried JOIN unmatched_addresses ON upper(oa_street_address) = list_reduce(
    [[upper(spelling)]] || voter_rewrites, lambda k, r: [replace(k[1], r[1], r[2])]
)[1]
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY key_used, row_id) = 1
