-- uses: expected_recall
SELECT
    feature_level,
    band,
    exact_pairs AS pair_count,
    round(expected_pairs)::BIGINT AS found_pairs,
    found_pairs / pair_count AS recall
FROM expected_recall
