-- uses: held_features
WITH counts AS (
    SELECT feature_level, soar_no, 'entity' AS kind, entity_id AS id, count(*) AS rating_count
    FROM held_features GROUP BY ALL
    UNION ALL
    SELECT feature_level, soar_no, 'product', product_id, count(*)
    FROM held_features GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY feature_level, soar_no, kind ORDER BY rating_count DESC, id) - 1 AS index
FROM counts
