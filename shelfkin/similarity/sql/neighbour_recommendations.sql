-- uses: product_sets, whole_year_neighbours
WITH ballots AS (
    SELECT voter.member_id, prodirlnbr, count(*) AS votes
    FROM whole_year_neighbours AS voter
    JOIN product_sets ON product_sets.member_id = voter.neighbour_id
    WHERE rank_no <= 10 AND jaccard_distance <= 0.9 + 1e-12
    GROUP BY ALL
)
SELECT
    member_id, prodirlnbr,
    (row_number() OVER (PARTITION BY member_id ORDER BY votes DESC, prodirlnbr))::INTEGER AS rank_no,
    votes
FROM ballots
ANTI JOIN product_sets USING (member_id, prodirlnbr)
QUALIFY rank_no <= 5
