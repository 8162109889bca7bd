-- uses: member_sales_enriched, offered_products
WITH occasions AS (
    SELECT member_id, wknbr, store, div_no, product_type, season, season_correspondence, list(prod_id) AS bought
    FROM member_sales_enriched
    WHERE unitqty > 0
    GROUP BY ALL
),
shelves AS (
    SELECT
        wk_nbr AS wknbr, locn_nbr AS store, div_nbr AS div_no, product_type, season, season_correspondence,
        list(DISTINCT prod_id) AS offered
    FROM offered_products
    WHERE prod_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (bought, offered), list_contains(bought, prod_id) AS chosen, len(offered) AS option_count
FROM (SELECT *, unnest(offered) AS prod_id FROM occasions NATURAL JOIN shelves)
