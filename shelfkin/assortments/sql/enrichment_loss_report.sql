-- uses: sale_pairings
WITH sales AS (
    SELECT
        sale_no, div_no, wknbr, unitqty,
        CASE
            WHEN count(assortment_id_prod || assortment_id_line || assortment_id_cls || assortment_id_imaprod) > 0
                THEN 'kept'
            WHEN count(prd_irl_no) = 0 THEN 'no_attributes'
            WHEN count(product_type || ima_product_type || class_key) = 0 THEN 'incomplete_attributes'
            WHEN count(assortment_id_prod) = 0 THEN 'no_assortment'
            ELSE 'no_level_match'
        END AS outcome
    FROM sale_pairings
    GROUP BY ALL
)
SELECT div_no, wknbr, outcome, count(*) AS row_count, coalesce(sum(unitqty), 0)::BIGINT AS units
FROM sales
GROUP BY ALL
