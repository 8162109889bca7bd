-- uses: distinct_receipts, fiscal_days, sku_hierarchy
SELECT
    sku_hierarchy.*, locn_nbr, wk_nbr,
    sum(rcp_un_qt)::BIGINT AS ttl_receipt_units,
    sum(rcp_cst_dlr) AS ttl_receipt_cost
FROM distinct_receipts
JOIN fiscal_days USING (day_nbr)
JOIN sku_hierarchy USING (sku_id)
GROUP BY ALL
