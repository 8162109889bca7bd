-- uses: feature_sets
WITH members AS (
    SELECT feature_level, soar_no, season1, entity_id, list(product_id ORDER BY product_id) AS features
    FROM feature_sets
    GROUP BY ALL
)
SELECT
    feature_level, soar_no, season1, entity_id AS member_id,
    min(entity_id) OVER alike AS group_id,
    count(*) OVER alike AS group_size,
    len(features) AS feature_count
FROM members
WINDOW alike AS (PARTITION BY feature_level, soar_no, season1, features)
QUALIFY group_size > 1
