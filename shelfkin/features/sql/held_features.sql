SELECT * RENAME (member_id AS entity_id, product_assortment_feature AS product_id)
FROM feature_extracts
WHERE unitqty > 0 AND member_id <> '' AND product_assortment_feature <> ''
