-- uses: feature_sets
SELECT
    feature_level, soar_no, season1, product_id AS product_assortment_feature,
    (row_number() OVER (slice ORDER BY count(*) DESC, product_id))::INTEGER AS rank_no,
    count(*) AS member_count,
    member_count * member_count AS pairings,
    pairings / sum(count(*) * count(*)) OVER slice AS pairing_share
FROM feature_sets
GROUP BY feature_level, soar_no, season1, product_id
WINDOW slice AS (PARTITION BY feature_level, soar_no, season1)
QUALIFY rank_no <= 20
