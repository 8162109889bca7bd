-- uses: bucketed_stock
WITH in_stock AS (
    SELECT DISTINCT locn_nbr, wk_nbr, (sku_id // 1000)::VARCHAR AS product
    FROM bucketed_stock
    WHERE bucket = 'on hand' AND locn_nbr IS NOT NULL AND wk_nbr IS NOT NULL AND sku_id >= 1000
    GROUP BY locn_nbr, wk_nbr, sku_id
    HAVING sum(ttl_un_qt) > 0
)
SELECT locn_nbr, wk_nbr, count(*) AS product_count, string_agg(product, ',' ORDER BY product) AS products
FROM in_stock
GROUP BY ALL
