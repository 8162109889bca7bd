-- uses: store_feature_ratings
WITH stores AS (
    SELECT *, count(*) OVER (PARTITION BY feature_level, entity_id) AS set_size FROM store_feature_ratings
)
SELECT
    feature_level, a.entity_id AS entity_a, b.entity_id AS entity_b,
    count(*) AS shared_count,
    a.set_size + b.set_size - shared_count AS union_count,
    1 - shared_count / union_count AS jaccard_distance
FROM stores AS a
JOIN stores AS b USING (feature_level, product_id)
GROUP BY feature_level, a.entity_id, b.entity_id, a.set_size, b.set_size
