-- uses: fiscal_days
SELECT
    sku_id, locn_nbr, wk_nbr,
    count(*) AS receipt_count,
    coalesce(sum(rcp_un_qt), 0)::BIGINT AS ttl_receipt_units,
    coalesce(sum(rcp_cst_dlr), 0) AS ttl_receipt_cost
FROM (SELECT DISTINCT * FROM daily_receipts)
JOIN fiscal_days USING (day_nbr)
GROUP BY ALL
