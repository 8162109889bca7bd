WITH placements (source, prd_irl_no, class) AS (
    SELECT 'hierarchy', left(sku_id::VARCHAR, -3), div_nbr || '_' || ln_nbr || '_' || cls_nbr
    FROM merch_hierarchy WHERE chain_ind = 'S'
    UNION
    SELECT 'item', prd_irl_no::VARCHAR, div_no || '_' || ln_no || '_' || cls_no FROM item_master
    UNION
    SELECT 'attribute', prd_irl_no, div_no || '_' || ln_no || '_' || cls_no FROM product_attributes
)
SELECT
    prd_irl_no,
    count(DISTINCT class) AS class_count,
    string_agg(class, ',' ORDER BY class) FILTER (source = 'hierarchy') AS hierarchy_classes,
    string_agg(class, ',' ORDER BY class) FILTER (source = 'item') AS item_classes,
    string_agg(class, ',' ORDER BY class) FILTER (source = 'attribute') AS attribute_classes
FROM placements
WHERE prd_irl_no <> '' AND class IS NOT NULL
GROUP BY prd_irl_no
HAVING class_count > 1
