-- uses: offered_products
WITH by_level AS (
    SELECT *, 'prod' AS assortment_level, '' AS level_key FROM offered_products
    UNION ALL
    SELECT *, 'class', class_product_type FROM offered_products WHERE product_type IS NOT NULL
    UNION ALL
    SELECT *, 'line', line_product_type FROM offered_products WHERE product_type IS NOT NULL
    UNION ALL
    SELECT *, 'ima', ima_product_type FROM offered_products
)
SELECT
    assortment_level, div_nbr, product_type, level_key, season, season_correspondence, wk_nbr,
    locn_nbr::VARCHAR AS locn_nbr,
    string_agg(DISTINCT prod_id, ',' ORDER BY prod_id) AS assortment_id
FROM by_level
GROUP BY ALL
