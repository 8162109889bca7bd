-- uses: store_assortment_labels, member_sales_enriched
WITH exposure AS (
    SELECT
        div_nbr, label,
        count(DISTINCT (locn_nbr, wk_nbr)) AS store_weeks,
        count(DISTINCT locn_nbr) AS store_count
    FROM store_assortment_labels
    WHERE assortment_level = 'prod' AND locn_nbr IS NOT NULL
    GROUP BY ALL
)
SELECT
    exposure.*,
    count(DISTINCT member_id) AS member_count,
    coalesce(sum(unitqty), 0)::BIGINT AS units,
    coalesce(sum(netsellamt), 0) AS net_sales,
    units / store_weeks AS units_per_store_week
FROM exposure
LEFT JOIN member_sales_enriched ON div_no = div_nbr AND assortment_id_prod = label
GROUP BY div_nbr, label, store_weeks, store_count
