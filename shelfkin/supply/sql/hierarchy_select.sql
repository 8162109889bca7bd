-- uses: selected_divisions
SELECT DISTINCT gro_nbr, gro_desc, ctg_nbr, ctg_desc, vbs_nbr, vbs_desc, div_nbr, div_desc
FROM merch_hierarchy
SEMI JOIN selected_divisions ON div_nbr = div_no
WHERE gro_nbr = 803
