-- uses: qualifying_lines
SELECT
    wknbr, locnnbr AS store, skuid,
    count(*) AS line_count,
    coalesce(sum(counted_units), 0)::BIGINT AS sold_qty,
    max(trandt) AS last_sale_date
FROM qualifying_lines
GROUP BY ALL
