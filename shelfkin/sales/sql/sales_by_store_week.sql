-- uses: lines_with_masters
SELECT
    wknbr, locnnbr AS store, trantypeind, cls_ds, skuid, prodirlnbr, itmnbr AS item, item_dsc, ssn_cd,
    sum(counted_units)::BIGINT AS sold_qty
FROM lines_with_masters
GROUP BY ALL
