-- uses: qualifying_lines
SELECT
    locnnbr AS store, wknbr, dvsnnbr,
    count(DISTINCT (lyltycardnbr, trandt)) FILTER (lyltycardnbr IS NOT NULL) AS trips,
    sum(unitqty)::BIGINT AS unitqty,
    sum(COLUMNS('amt$'))
FROM qualifying_lines
GROUP BY ALL
