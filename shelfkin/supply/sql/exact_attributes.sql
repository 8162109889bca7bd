SELECT DISTINCT
    prd_irl_no, product_type, ima_product_type,
    div_no || '_' || ln_no AS line_key,
    line_key || '_' || cls_no AS class_key
FROM product_attributes
