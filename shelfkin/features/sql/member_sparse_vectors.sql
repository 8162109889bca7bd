-- uses: rating_index_etl, feature_dimension
SELECT
    feature_level, soar_no, entity_id, entity_index, dimension,
    list(product_index ORDER BY product_index) AS indices,
    list(rating ORDER BY product_index) AS ratings
FROM (SELECT * REPLACE (sum(rating) AS rating) FROM rating_index_etl GROUP BY ALL)
NATURAL JOIN feature_dimension
GROUP BY ALL
