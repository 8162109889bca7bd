-- uses: store_assortment_labels, fiscal_weeks
WITH weeks AS (
    SELECT DISTINCT assortment_level, locn_nbr, div_nbr, label, wk_nbr, week_index
    FROM store_assortment_labels
    JOIN fiscal_weeks USING (wk_nbr)
    WHERE locn_nbr IS NOT NULL
),
runs AS (
    SELECT *, week_index - row_number() OVER offer AS run
    FROM weeks
    WINDOW offer AS (PARTITION BY assortment_level, locn_nbr, div_nbr, label ORDER BY week_index)
)
SELECT
    assortment_level, locn_nbr, div_nbr, label,
    min(wk_nbr) AS first_week, max(wk_nbr) AS last_week, count(*) AS week_count
FROM runs
GROUP BY assortment_level, locn_nbr, div_nbr, label, run
