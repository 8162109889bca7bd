-- uses: assortment_eligible, season_decode
SELECT DISTINCT
    locn_nbr, wk_nbr, div_nbr, offer.prd_irl_no,
    div_nbr || '-' || offer.prd_irl_no || '-' || ssn_cd AS prod_id,
    COLUMNS('product_type$'),
    season,
    CASE
        WHEN coalesce(season, 'special') = 'special' THEN 'special'
        ELSE if(left(wk_nbr::VARCHAR, 4)::INTEGER <= season_year, 'current', 'aged')
    END AS season_correspondence
FROM assortment_eligible AS offer
LEFT JOIN season_decode ON season_decode.prd_irl_no::VARCHAR = offer.prd_irl_no
