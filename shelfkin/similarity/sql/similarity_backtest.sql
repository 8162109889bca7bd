-- uses: sliced_purchases
WITH totals AS (
    SELECT feature_level, soar_no, season1, member_id, product_assortment_feature AS feature, sum(unitqty) AS units
    FROM sliced_purchases
    WHERE wknbr <= 201626 AND member_id IS NOT NULL
    GROUP BY ALL
),
varied AS (
    SELECT * FROM totals WHERE units > 0
    QUALIFY count(*) OVER (PARTITION BY feature_level, soar_no, season1, member_id) > 1
),
earlier AS (
    SELECT *, count(*) OVER (PARTITION BY feature_level, soar_no, season1, member_id) AS size
    FROM varied
    WHERE units <= 20 AND feature IS NOT NULL
),
later AS (
    SELECT member_id, list(DISTINCT prodirlnbr) AS products
    FROM member_purchases
    WHERE wknbr > 201626 AND unitqty > 0 AND prodirlnbr IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT
        feature_level, soar_no, season1, a.member_id AS member_a, b.member_id AS member_b,
        a.size + b.size AS sizes,
        count(*) AS shared
    FROM earlier a
    JOIN earlier b USING (feature_level, soar_no, season1, feature)
    WHERE a.member_id < b.member_id
    GROUP BY ALL
),
followed AS (
    SELECT
        feature_level,
        (10 * (sizes - 2 * shared) // (sizes - shared))::INTEGER AS band,
        len(a.products) + len(b.products) AS later_sizes,
        len(list_intersect(a.products, b.products)) AS later_shared
    FROM pairs
    LEFT JOIN later a ON a.member_id = member_a
    LEFT JOIN later b ON b.member_id = member_b
)
SELECT
    feature_level,
    band,
    count(*) AS pair_count,
    count(later_sizes) AS active_pairs,
    count(*) FILTER (later_shared > 0) AS alike_pairs,
    avg(1 - later_shared / (later_sizes - later_shared)) AS later_distance
FROM followed
GROUP BY ALL
