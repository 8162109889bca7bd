-- uses: offered_products, fiscal_weeks
WITH present AS (
    SELECT DISTINCT locn_nbr, div_nbr, week_index, prd_irl_no, true AS is_present
    FROM offered_products
    JOIN fiscal_weeks USING (wk_nbr)
    WHERE locn_nbr IS NOT NULL AND div_nbr IS NOT NULL
),
past AS (
    SELECT locn_nbr, div_nbr, week_index + 1 AS week_index, prd_irl_no, true AS was_present FROM present
)
SELECT
    locn_nbr, div_nbr, wk_nbr,
    count(*) FILTER (was_present IS NULL) AS added,
    count(*) FILTER (is_present IS NULL) AS dropped,
    count(*) FILTER (is_present AND was_present) AS kept,
    1 - kept / count(*) AS jaccard_distance
FROM (SELECT * FROM present NATURAL FULL JOIN past)
JOIN fiscal_weeks USING (week_index)
GROUP BY locn_nbr, div_nbr, wk_nbr
