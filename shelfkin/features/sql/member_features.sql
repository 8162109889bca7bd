-- uses: sliced_purchases
SELECT
    feature_level, soar_no, season1, member_id, product_assortment_feature,
    sum(unitqty)::BIGINT AS unitqty,
    count(DISTINCT member_id) AS membercount
FROM sliced_purchases
GROUP BY ALL
