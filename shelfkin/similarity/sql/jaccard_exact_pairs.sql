-- uses: feature_sets
SELECT
    feature_level, soar_no, season1, a.entity_id AS entity_a, b.entity_id AS entity_b,
    count(*) AS shared_count,
    a.set_size + b.set_size - shared_count AS union_count,
    1 - shared_count / union_count AS jaccard_distance
FROM feature_sets AS a
JOIN feature_sets AS b USING (feature_level, soar_no, season1, product_id)
GROUP BY feature_level, soar_no, season1, a.entity_id, b.entity_id, a.set_size, b.set_size
