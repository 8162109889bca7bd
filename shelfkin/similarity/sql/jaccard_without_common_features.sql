-- uses: feature_sets
WITH rare AS (
    SELECT * FROM feature_sets
    QUALIFY count(*) OVER (PARTITION BY feature_level, soar_no, season1, product_id) <= 20
),
reduced AS (
    SELECT *, count(*) OVER (PARTITION BY feature_level, soar_no, season1, entity_id) AS kept FROM rare
)
SELECT
    feature_level, soar_no, season1, a.entity_id AS entity_a, b.entity_id AS entity_b,
    count(*) AS shared_count,
    1 - shared_count / (a.kept + b.kept - shared_count) AS jaccard_distance
FROM reduced AS a
JOIN reduced AS b USING (feature_level, soar_no, season1, product_id)
WHERE a.entity_id < b.entity_id
GROUP BY feature_level, soar_no, season1, a.entity_id, b.entity_id, a.kept, b.kept
