-- uses: jaccard_exact_pairs
SELECT feature_level, entity_a AS member_id, entity_b AS linked_id, max(shared_count / union_count) AS weight
FROM jaccard_exact_pairs
WHERE entity_a <> entity_b AND 2 * shared_count >= union_count
GROUP BY ALL
