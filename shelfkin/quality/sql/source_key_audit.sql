WITH master_rows (table_name, key_value, content) AS (
    SELECT 'item_master', prd_irl_no::VARCHAR, item_master::VARCHAR FROM item_master
    UNION ALL
    SELECT 'product_seasons', prd_irl_no::VARCHAR, product_seasons::VARCHAR FROM product_seasons
    UNION ALL
    SELECT 'product_attributes', prd_irl_no, product_attributes::VARCHAR FROM product_attributes
    UNION ALL
    SELECT 'merch_hierarchy', sku_id::VARCHAR, merch_hierarchy::VARCHAR FROM merch_hierarchy WHERE chain_ind = 'S'
    UNION ALL
    SELECT 'facilities', fty_id_no::VARCHAR, '' FROM facilities
)
SELECT
    table_name, key_value,
    count(*) AS row_count,
    count(DISTINCT content) AS distinct_rows,
    if(distinct_rows = 1, 'repeated', 'conflicting') AS finding
FROM master_rows
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING row_count > 1
