WITH facts (table_name, sku, store, date) AS (
    SELECT 'weekly_inventory', sku_id, locn_nbr, wk_end_dt FROM weekly_inventory
    UNION ALL
    SELECT 'daily_receipts', sku_id, locn_nbr, day_nbr FROM daily_receipts
    UNION ALL
    SELECT 'pos_detail', skuid, locnnbr, trandt FROM pos_detail
),
looked_up (table_name, link, value, is_known) AS (
    SELECT table_name, 'sku', sku::VARCHAR, EXISTS (FROM merch_hierarchy WHERE sku_id = sku) FROM facts
    UNION ALL
    SELECT table_name, 'store', store::VARCHAR, EXISTS (FROM facilities WHERE fty_id_no = store) FROM facts
    UNION ALL
    SELECT table_name, 'date', date::VARCHAR, EXISTS (FROM fiscal_calendar WHERE acctg_dt = date) FROM facts
),
links AS (
    SELECT *, unnest(['sku', 'store', 'date']) AS link
    FROM (SELECT unnest(['weekly_inventory', 'daily_receipts', 'pos_detail']) AS table_name)
)
SELECT
    table_name, link,
    count(is_known) AS row_count,
    count(is_known) FILTER (value IS NULL) AS null_rows,
    count(value) FILTER (NOT is_known) AS orphan_rows,
    count(DISTINCT value) FILTER (NOT is_known) AS orphan_keys
FROM links
NATURAL LEFT JOIN looked_up
GROUP BY ALL
