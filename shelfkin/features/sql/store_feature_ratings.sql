-- uses: purchase_features
SELECT
    feature_level, store::VARCHAR AS entity_id, product_assortment_feature AS product_id,
    sum(unitqty)::BIGINT AS unitqty,
    count(DISTINCT member_id)::DOUBLE AS rating
FROM purchase_features
WHERE store IS NOT NULL AND product_assortment_feature IS NOT NULL
GROUP BY ALL
HAVING sum(unitqty) > 0
