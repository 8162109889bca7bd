-- uses: jaccard_exact_pairs
SELECT
    feature_level, entity_a, entity_b,
    count(*) AS slice_count,
    count(DISTINCT soar_no) AS unit_count,
    min(jaccard_distance) AS min_distance,
    avg(jaccard_distance) AS mean_distance
FROM jaccard_exact_pairs
WHERE entity_a < entity_b
GROUP BY ALL
HAVING slice_count >= 2
