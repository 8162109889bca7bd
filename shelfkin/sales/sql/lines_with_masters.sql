-- uses: qualifying_lines
SELECT line.*, item.div_no, item.ln_no, item.cls_no, item.cls_ds, item.prd_ds AS item_dsc, code.ssn_cd
FROM qualifying_lines AS line
LEFT JOIN item_master AS item ON item.prd_irl_no = line.prodirlnbr
LEFT JOIN product_seasons AS code ON code.prd_irl_no = line.prodirlnbr
LEFT JOIN facilities ON fty_id_no = line.orignlfcltynbr
