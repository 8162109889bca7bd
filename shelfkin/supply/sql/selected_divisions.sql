SELECT div_no
FROM business_units
WHERE regexp_matches(soar_nm, 'APPAREL|TOOL|HOME')
