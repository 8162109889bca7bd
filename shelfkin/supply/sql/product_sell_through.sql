-- uses: receipts_weekly, sales_by_store_week
WITH movements AS (
    SELECT sku_id, wk_nbr, ttl_receipt_units AS received, 0 AS sold FROM receipts_weekly
    UNION ALL
    SELECT skuid, wknbr, 0, sold_qty FROM sales_by_store_week
),
weekly AS (
    SELECT
        sku_id // 1000 AS prd_irl_no, wk_nbr,
        coalesce(sum(received), 0)::BIGINT AS received,
        coalesce(sum(sold), 0)::BIGINT AS sold
    FROM movements
    WHERE sku_id >= 1000
    GROUP BY ALL
)
SELECT
    *,
    (sum(received) OVER so_far)::BIGINT AS received_to_date,
    (sum(sold) OVER so_far)::BIGINT AS sold_to_date,
    CASE WHEN received_to_date > 0 THEN sold_to_date / received_to_date END AS sell_through
FROM weekly
WINDOW so_far AS (PARTITION BY prd_irl_no ORDER BY wk_nbr)
