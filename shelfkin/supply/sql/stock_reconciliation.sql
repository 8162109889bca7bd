-- uses: bucketed_stock, fiscal_days, fiscal_weeks
WITH held AS (
    SELECT sku_id, locn_nbr, wk_nbr, week_index, coalesce(sum(ttl_un_qt), 0)::BIGINT AS closing_units
    FROM bucketed_stock
    JOIN fiscal_weeks USING (wk_nbr)
    WHERE bucket = 'on hand'
    GROUP BY ALL
),
carried_over AS (
    SELECT sku_id, locn_nbr, week_index + 1 AS week_index, closing_units AS opening_units FROM held
),
arrivals AS (
    SELECT sku_id, locn_nbr, wk_nbr, sum(rcp_un_qt) AS units
    FROM (SELECT DISTINCT * FROM daily_receipts)
    JOIN fiscal_days USING (day_nbr)
    GROUP BY ALL
),
departures AS (
    SELECT skuid AS sku_id, locnnbr AS locn_nbr, wknbr AS wk_nbr, sum(unitqty) AS units
    FROM pos_detail
    WHERE trantypeind = 'S'
    GROUP BY ALL
)
SELECT
    sku_id, locn_nbr, wk_nbr, opening_units,
    coalesce(arrivals.units, 0)::BIGINT AS received,
    coalesce(departures.units, 0)::BIGINT AS sold,
    closing_units,
    closing_units - opening_units - received + sold AS difference
FROM held
JOIN carried_over USING (sku_id, locn_nbr, week_index)
LEFT JOIN arrivals USING (sku_id, locn_nbr, wk_nbr)
LEFT JOIN departures USING (sku_id, locn_nbr, wk_nbr)
WHERE difference <> 0
