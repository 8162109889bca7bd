SELECT
    member_id, prodirlnbr,
    sum(unitqty) AS units,
    count(*) OVER (PARTITION BY member_id) AS set_size,
    count(*) OVER (PARTITION BY prodirlnbr) AS buyers
FROM member_purchases
WHERE unitqty > 0 AND member_id IS NOT NULL AND prodirlnbr IS NOT NULL
GROUP BY member_id, prodirlnbr
