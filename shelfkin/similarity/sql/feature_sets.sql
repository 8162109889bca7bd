-- uses: held_features
SELECT
    feature_level, soar_no, season1, entity_id, product_id,
    sum(unitqty) AS weight,
    count(*) OVER member AS set_size,
    sum(sum(unitqty)) OVER member AS set_weight
FROM held_features
GROUP BY feature_level, soar_no, season1, entity_id, product_id
WINDOW member AS (PARTITION BY feature_level, soar_no, season1, entity_id)
