-- uses: rating_extract, index_mapping
SELECT feature_level, soar_no, entity_id, product_id, rating, entity_index, product_index
FROM rating_extract
NATURAL JOIN (
    SELECT feature_level, soar_no, id AS entity_id, index AS entity_index
    FROM index_mapping WHERE kind = 'entity'
)
NATURAL JOIN (
    SELECT feature_level, soar_no, id AS product_id, index AS product_index
    FROM index_mapping WHERE kind = 'product'
)
