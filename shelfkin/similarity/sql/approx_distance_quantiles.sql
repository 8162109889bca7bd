-- uses: jaccard_exact_pairs
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY feature_level, soar_no, season1 ORDER BY jaccard_distance) AS place,
        count(*) OVER (PARTITION BY feature_level, soar_no, season1) AS pairs
    FROM jaccard_exact_pairs
    WHERE entity_a < entity_b
)
SELECT feature_level, soar_no, season1, pct, jaccard_distance
FROM (SELECT *, unnest([1, 5, 25, 50, 75, 95]) AS pct FROM ranked)
WHERE place = (pct * pairs + 99) // 100
