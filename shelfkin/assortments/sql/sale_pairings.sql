-- uses: member_sales_agg, exact_attributes, store_assortment_labels
WITH pairings AS (
    SELECT sale.*, attribute.*, wknbr AS wk_nbr, store::VARCHAR AS locn_nbr, div_no AS div_nbr
    FROM (SELECT *, row_number() OVER () AS sale_no FROM member_sales_agg) AS sale
    LEFT JOIN exact_attributes AS attribute ON attribute.prd_irl_no = sale.prodirlnbr::VARCHAR
)
SELECT *
FROM pairings
NATURAL LEFT JOIN (
    SELECT * EXCLUDE (assortment_level, level_key) RENAME (label AS assortment_id_prod)
    FROM store_assortment_labels WHERE assortment_level = 'prod'
)
NATURAL LEFT JOIN (
    SELECT * EXCLUDE (assortment_level) RENAME (level_key AS line_key, label AS assortment_id_line)
    FROM store_assortment_labels WHERE assortment_level = 'line'
)
NATURAL LEFT JOIN (
    SELECT * EXCLUDE (assortment_level) RENAME (level_key AS class_key, label AS assortment_id_cls)
    FROM store_assortment_labels WHERE assortment_level = 'class'
)
NATURAL LEFT JOIN (
    SELECT * EXCLUDE (assortment_level) RENAME (level_key AS ima_product_type, label AS assortment_id_imaprod)
    FROM store_assortment_labels WHERE assortment_level = 'ima'
)
