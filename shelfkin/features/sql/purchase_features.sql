SELECT
    *,
    div_no || product_type || if(feature_level = 'class', ln_no::VARCHAR, '')
        || season || season_correspondence || prodirlnbr || label AS product_assortment_feature
FROM (
    SELECT
        *,
        unnest(['class', 'line', 'prod', 'na']) AS feature_level,
        unnest([assortment_id_cls, assortment_id_line, assortment_id_prod, assortment_id_na]) AS label
    FROM member_purchases
)
