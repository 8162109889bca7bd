-- uses: jaccard_exact_pairs
SELECT *
FROM jaccard_exact_pairs
WHERE entity_a < entity_b AND 5 * shared_count > 2 * union_count
