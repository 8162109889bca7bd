-- uses: inventory_buckets, receipts_store_week_sku, sales_by_store_week
WITH stock AS (
    SELECT *, left(sku_id::VARCHAR, -3) AS product FROM inventory_buckets
),
types AS (
    SELECT try_cast(prd_irl_no AS BIGINT) AS product, product_type, ima_product_type
    FROM product_attributes
    WHERE regexp_full_match(prd_irl_no, '\s*[+-]?\d+\s*')
)
SELECT
    div_nbr, ln_nbr, sbl_nbr, cls_nbr, sku_id, stock.product AS prd_irl_no, locn_nbr, wk_nbr, wk_end_dt,
    COLUMNS('_inv_units$'),
    coalesce(ttl_receipt_units, 0) AS ttl_receipt_units,
    coalesce(ttl_receipt_cost, 0) AS ttl_receipt_cost,
    coalesce(sold_qty, 0) AS sold_qty,
    itm_no, nat_sll_prc, product_type, ima_product_type,
    div_nbr || '_' || ln_nbr || '_' || cls_nbr AS class_product_type,
    div_nbr || '_' || ln_nbr AS line_product_type
FROM stock
LEFT JOIN receipts_store_week_sku USING (sku_id, locn_nbr, wk_nbr)
LEFT JOIN sales_by_store_week ON skuid = sku_id AND store = locn_nbr AND wknbr = wk_nbr
LEFT JOIN (SELECT * FROM item_master WHERE itm_purg_dt IS NULL) AS live
    ON live.prd_irl_no::VARCHAR = stock.product AND live.div_no = div_nbr
LEFT JOIN types ON types.product = live.prd_irl_no
