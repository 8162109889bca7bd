-- uses: lines_with_masters, inventory_buckets, season_decode
SELECT
    lyltycardnbr::VARCHAR AS member_id, wknbr, locnnbr AS store, ringinglocnnbr, trantypeind,
    mrchndssoldstscd, div_no, ln_no, cls_no, cls_ds, skuid, prodirlnbr, item_dsc, ssn_cd,
    div_no || '-' || prodirlnbr || '-' || ssn_cd AS prod_id,
    coalesce(code.season, 'special') AS season,
    CASE
        WHEN coalesce(code.season, 'special') = 'special' THEN 'special'
        ELSE if(left(wknbr::VARCHAR, 4)::INTEGER <= season_year, 'current', 'aged')
    END AS season_correspondence,
    sum(COLUMNS('amt$')),
    sum(unitqty)::BIGINT AS unitqty
FROM lines_with_masters
SEMI JOIN inventory_buckets ON div_nbr = div_no
LEFT JOIN (SELECT DISTINCT ssn_cd, season, season_year FROM season_decode) AS code USING (ssn_cd)
WHERE trandt > DATE '2017-01-01' AND lyltycardnbr IS NOT NULL
GROUP BY ALL
