-- uses: jaccard_exact_pairs
SELECT
    feature_level,
    (10 * (union_count - shared_count) // union_count)::INTEGER AS band,
    count(*) AS exact_pairs,
    sum(1 - pow(jaccard_distance, 100)) AS expected_pairs
FROM jaccard_exact_pairs
WHERE entity_a < entity_b
GROUP BY ALL
