SELECT v.*,
       list_reduce(
           [[upper(concat_ws(' ', vf_streetno, vf_streetprefix, vf_streetname, vf_streettype, vf_zip5))]]
           || voter_rewrites,
           lambda k, r: [replace(k[1], r[1], r[2])]
       )[1] AS vf_street_address,
       upper(concat_ws(' ', vf_streetno, vf_streetname, vf_streettype, vf_zip5)) AS vf_street_address_no_prefix,
       concat_ws(' ', vf_streetno, vf_streetname, vf_zip5) AS vf_street_address_no_type,
       if(vf_apttype = '', 'n', 'y') AS vf_multi_unit,
       county_code || CASE
           WHEN length(vf_precinctname) >= 4 THEN vf_precinctname
           WHEN left(vf_precinctname, 1) IN ('+', '-') THEN vf_precinctname[1] || lpad(vf_precinctname[2:], 3, '0')
           ELSE lpad(vf_precinctname, 4, '0')
       END AS vf_cntyvtd
FROM filled_voters v JOIN key_rules ON true LEFT JOIN county_codes ON county_name = vf_countyname
