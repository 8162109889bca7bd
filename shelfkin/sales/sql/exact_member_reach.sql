WITH lines AS (
    SELECT dvsnnbr, wknbr, lyltycardnbr, min(wknbr) OVER (PARTITION BY dvsnnbr, lyltycardnbr) AS first_week
    FROM pos_detail
    WHERE trantypeind = 'S' AND lyltycardnbr IS NOT NULL AND dvsnnbr IS NOT NULL AND wknbr IS NOT NULL
),
weekly AS (
    SELECT
        dvsnnbr, wknbr, count(*) AS line_count,
        count(DISTINCT lyltycardnbr) AS week_members,
        count(DISTINCT lyltycardnbr) FILTER (wknbr = first_week) AS newcomers
    FROM lines
    GROUP BY ALL
)
SELECT
    * EXCLUDE (newcomers),
    (sum(newcomers) OVER (PARTITION BY dvsnnbr ORDER BY wknbr))::BIGINT AS members_to_date
FROM weekly
