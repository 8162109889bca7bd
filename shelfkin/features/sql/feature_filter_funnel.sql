-- uses: member_features
WITH slices AS (
    SELECT *, unnest(['basic', 'ss', 'fw']) AS season1
    FROM (
        SELECT *, unnest(range(101, 106)) AS soar_no
        FROM (SELECT unnest(['class', 'line', 'prod', 'na']) AS feature_level)
    )
),
fates AS (
    SELECT
        *,
        CASE
            WHEN coalesce(unitqty, 0) <= 0 THEN 'not_positive'
            WHEN unitqty > 20 THEN 'above_limit'
            WHEN member_id IS NOT NULL AND count(*) FILTER (unitqty > 0) OVER member = 1 THEN 'single_feature'
            WHEN member_id IS NULL OR product_assortment_feature IS NULL THEN 'null_key'
            ELSE 'usable'
        END AS fate
    FROM member_features
    WINDOW member AS (PARTITION BY feature_level, soar_no, season1, member_id)
)
SELECT
    feature_level, soar_no, season1,
    count(fate) AS group_count,
    count(*) FILTER (fate = 'not_positive') AS not_positive,
    count(*) FILTER (fate = 'above_limit') AS above_limit,
    count(*) FILTER (fate = 'single_feature') AS single_feature,
    count(*) FILTER (fate = 'null_key') AS null_key,
    count(*) FILTER (fate = 'usable') AS usable,
    count(DISTINCT member_id) FILTER (fate = 'usable') AS member_count,
    count(DISTINCT product_assortment_feature) FILTER (fate = 'usable') AS feature_count
FROM slices
NATURAL LEFT JOIN fates
GROUP BY ALL
