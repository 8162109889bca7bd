-- uses: receipts_weekly
SELECT
    sku_id, locn_nbr, wk_nbr,
    sum(ttl_receipt_units)::BIGINT AS ttl_receipt_units,
    sum(ttl_receipt_cost) AS ttl_receipt_cost
FROM receipts_weekly
GROUP BY ALL
