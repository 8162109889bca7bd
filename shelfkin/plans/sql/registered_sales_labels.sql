-- uses: store_assortments, assortment_ids, member_sales_enriched
WITH relabelled AS (
    SELECT
        assortment_level, div_nbr, product_type AS kind, prefix || '_' || unique_id AS label,
        prefix || '_' || row_number() OVER (
            PARTITION BY assortment_level, div_nbr, product_type, level_key, season, season_correspondence
            ORDER BY first_load, assortment_id
        ) AS registered
    FROM (
        SELECT assortment_ids.*, min(if(wk_nbr <= 201726, 1, 2)) AS first_load
        FROM assortment_ids
        NATURAL JOIN store_assortments
        GROUP BY ALL
    )
)
SELECT sale.* REPLACE (
    p.registered AS assortment_id_prod, l.registered AS assortment_id_line,
    c.registered AS assortment_id_cls, i.registered AS assortment_id_imaprod
)
FROM member_sales_enriched AS sale
JOIN relabelled AS p ON p.div_nbr = div_no AND p.kind = product_type AND p.label = assortment_id_prod
JOIN relabelled AS l ON l.div_nbr = div_no AND l.kind = product_type AND l.label = assortment_id_line
JOIN relabelled AS c ON c.div_nbr = div_no AND c.kind = product_type AND c.label = assortment_id_cls
JOIN relabelled AS i ON i.div_nbr = div_no AND i.kind = product_type AND i.label = assortment_id_imaprod
