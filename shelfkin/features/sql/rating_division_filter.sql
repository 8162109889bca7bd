-- uses: held_features
SELECT feature_level, soar_no, season1, entity_id, product_id, unitqty::DOUBLE AS rating
FROM held_features
WHERE div_no IN (5, 12, 23, 34, 52)
