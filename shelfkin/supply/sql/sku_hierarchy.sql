-- uses: hierarchy_select
SELECT DISTINCT gro_nbr, vbs_nbr, div_nbr, ln_nbr, sbl_nbr, cls_nbr, sku_id
FROM merch_hierarchy
SEMI JOIN hierarchy_select USING (gro_nbr)
WHERE chain_ind = 'S'
