-- uses: product_sets, whole_year_neighbours
WITH seeds AS (
    SELECT member_id AS seed_id
    FROM product_sets
    GROUP BY member_id
    QUALIFY row_number() OVER (ORDER BY sum(units) DESC, member_id) <= (count(*) OVER () + 99) // 100
)
SELECT
    member_id,
    arg_min(neighbour_id, rank_no) AS seed_id,
    min(jaccard_distance) AS jaccard_distance,
    count(*) AS seed_count
FROM whole_year_neighbours
WHERE neighbour_id IN (FROM seeds) AND member_id NOT IN (FROM seeds)
GROUP BY member_id
