SELECT
    feature_level, soar_no, season1,
    nullif(member_id, '') AS member_id,
    nullif(product_assortment_feature, '') AS product_assortment_feature,
    unitqty, membercount
FROM feature_extracts
