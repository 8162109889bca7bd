-- uses: offered_products
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY wk_nbr, locn_nbr) AS product_count
    FROM (SELECT DISTINCT wk_nbr, locn_nbr, prd_irl_no FROM offered_products WHERE locn_nbr IS NOT NULL)
),
nearest AS (
    SELECT
        wk_nbr, own.locn_nbr, other.locn_nbr AS nearest_store,
        1 - count(*) / (own.product_count + other.product_count - count(*)) AS jaccard_distance
    FROM ranges AS own
    JOIN ranges AS other USING (wk_nbr, prd_irl_no)
    WHERE own.locn_nbr <> other.locn_nbr
    GROUP BY wk_nbr, own.locn_nbr, other.locn_nbr, own.product_count, other.product_count
    QUALIFY row_number() OVER (PARTITION BY wk_nbr, own.locn_nbr ORDER BY jaccard_distance, nearest_store) = 1
)
SELECT *
FROM (SELECT DISTINCT wk_nbr, locn_nbr, product_count FROM ranges)
LEFT JOIN nearest USING (wk_nbr, locn_nbr)
