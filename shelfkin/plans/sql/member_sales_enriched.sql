-- uses: sale_pairings
SELECT
    member_id, wknbr, store, ringinglocnnbr, trantypeind, mrchndssoldstscd, div_no, ln_no, cls_no, skuid,
    prodirlnbr, ssn_cd, prod_id, season_correspondence, season, product_type, COLUMNS('amt$'), unitqty,
    COLUMNS('^assortment_id_'), '_ALL_' AS assortment_id_na
FROM sale_pairings
WHERE COLUMNS('^assortment_id_') IS NOT NULL
