-- uses: feature_sets
SELECT
    feature_level, soar_no, season1, a.entity_id AS entity_a, b.entity_id AS entity_b,
    sum(least(a.weight, b.weight))::BIGINT AS min_sum,
    (a.set_weight + b.set_weight - min_sum)::BIGINT AS max_sum,
    1 - min_sum / max_sum AS weighted_distance
FROM feature_sets AS a
JOIN feature_sets AS b USING (feature_level, soar_no, season1, product_id)
WHERE a.entity_id < b.entity_id
GROUP BY feature_level, soar_no, season1, a.entity_id, b.entity_id, a.set_weight, b.set_weight
