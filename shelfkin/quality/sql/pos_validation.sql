-- uses: fiscal_days
SELECT
    locnnbr AS store,
    CASE
        WHEN wknbr IS NULL OR trandt IS NULL OR locnnbr IS NULL OR skuid IS NULL OR prodirlnbr IS NULL
            THEN 'missing_key'
        WHEN unitqty IS NULL THEN 'missing_quantity'
        WHEN wknbr IS DISTINCT FROM wk_nbr THEN 'wrong_week'
        WHEN prd_irl_no IS NULL THEN 'unknown_product'
        ELSE 'ok'
    END AS verdict,
    count(*) AS line_count,
    coalesce(sum(unitqty), 0)::BIGINT AS units
FROM pos_detail
LEFT JOIN fiscal_days ON day_nbr = trandt
LEFT JOIN (SELECT DISTINCT prd_irl_no FROM item_master) ON prd_irl_no = prodirlnbr
GROUP BY ALL
