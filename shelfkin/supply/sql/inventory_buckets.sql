-- uses: bucketed_stock, sku_hierarchy
SELECT
    sku_hierarchy.*, locn_nbr, wk_nbr, wk_end_dt,
    sum(if(bucket = 'on hand', ttl_un_qt, 0))::BIGINT AS on_hand_inv_units,
    sum(if(bucket = 'spoilt', ttl_un_qt, 0))::BIGINT AS damaged_or_unsellable_inv_units,
    sum(if(bucket = 'in transit', ttl_un_qt, 0))::BIGINT AS in_transit_inv_units,
    sum(if(bucket = 'on order', ttl_un_qt, 0))::BIGINT AS on_order_inv_units
FROM bucketed_stock
JOIN sku_hierarchy USING (sku_id)
WHERE wk_end_dt BETWEEN DATE '2017-02-05' AND DATE '2018-02-03'
GROUP BY ALL
