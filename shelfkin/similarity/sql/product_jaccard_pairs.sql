-- uses: product_sets
SELECT
    a.prodirlnbr AS product_a, b.prodirlnbr AS product_b,
    count(*) AS shared_members, a.buyers AS members_a, b.buyers AS members_b,
    1 - shared_members / (members_a + members_b - shared_members) AS jaccard_distance
FROM product_sets AS a
JOIN product_sets AS b USING (member_id)
WHERE a.prodirlnbr < b.prodirlnbr
GROUP BY a.prodirlnbr, b.prodirlnbr, a.buyers, b.buyers
HAVING shared_members >= 2
