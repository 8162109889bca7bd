-- uses: product_sets
WITH pairs AS (
    SELECT
        a.member_id, b.member_id AS neighbour_id,
        1 - count(*) / (a.set_size + b.set_size - count(*)) AS jaccard_distance
    FROM product_sets AS a
    JOIN product_sets AS b USING (prodirlnbr)
    WHERE a.member_id <> b.member_id
    GROUP BY a.member_id, b.member_id, a.set_size, b.set_size
)
SELECT
    member_id, neighbour_id,
    (row_number() OVER (PARTITION BY member_id ORDER BY jaccard_distance, neighbour_id))::INTEGER AS rank_no,
    jaccard_distance
FROM pairs
