-- uses: store_assortments
SELECT
    *,
    CASE assortment_level
        WHEN 'prod' THEN 'prd_' || div_nbr
        WHEN 'class' THEN 'cls_' || level_key
        WHEN 'line' THEN 'ln_' || level_key
        WHEN 'ima' THEN 'ima_' || level_key
    END || '_' || product_type || '_' || season || '_' || season_correspondence AS prefix,
    row_number() OVER (
        PARTITION BY assortment_level, div_nbr, product_type, level_key, season, season_correspondence
        ORDER BY assortment_id
    ) AS unique_id
FROM (SELECT DISTINCT * EXCLUDE (wk_nbr, locn_nbr) FROM store_assortments)
WHERE assortment_id IS NOT NULL AND prefix IS NOT NULL
