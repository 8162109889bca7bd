-- uses: jaccard_exact_pairs
SELECT feature_level, soar_no, season1, jaccard_distance, count(*) AS pairs
FROM jaccard_exact_pairs
WHERE entity_a < entity_b
GROUP BY ALL
