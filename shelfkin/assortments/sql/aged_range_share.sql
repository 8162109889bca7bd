-- uses: offered_products
WITH products AS (
    SELECT
        locn_nbr, wk_nbr, div_nbr, prd_irl_no,
        min(list_position(['current', 'aged', 'special'], season_correspondence)) AS standing
    FROM offered_products
    GROUP BY ALL
)
SELECT
    locn_nbr, wk_nbr, div_nbr,
    count(*) FILTER (standing = 1) AS current_products,
    count(*) FILTER (standing = 2) AS aged_products,
    count(*) FILTER (standing = 3) AS special_products,
    aged_products / count(*) AS aged_share
FROM products
GROUP BY locn_nbr, wk_nbr, div_nbr
