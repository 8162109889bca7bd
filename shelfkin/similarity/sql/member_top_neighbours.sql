-- uses: jaccard_exact_pairs
SELECT
    feature_level, soar_no, season1, entity_a AS member_id, entity_b AS neighbour_id,
    (row_number() OVER nearest_first)::INTEGER AS rank_no,
    jaccard_distance
FROM jaccard_exact_pairs
WHERE entity_a <> entity_b
WINDOW nearest_first AS (PARTITION BY feature_level, soar_no, season1, entity_a ORDER BY jaccard_distance, entity_b)
QUALIFY rank_no <= 10
