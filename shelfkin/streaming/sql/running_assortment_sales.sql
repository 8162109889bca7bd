-- uses: member_sales_enriched
SELECT
    wknbr, div_no, assortment_id_cls,
    count(DISTINCT member_id) AS member_count,
    coalesce(sum(unitqty), 0)::BIGINT AS units,
    coalesce(sum(netsellamt), 0) AS net_sales
FROM member_sales_enriched
GROUP BY ALL
