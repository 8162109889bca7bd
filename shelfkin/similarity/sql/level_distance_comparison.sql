-- uses: jaccard_exact_pairs, feature_sets
WITH presence AS (
    SELECT soar_no, season1, entity_id, list(DISTINCT feature_level) AS levels FROM feature_sets GROUP BY ALL
),
pairs AS (
    SELECT soar_no, season1, entity_a, entity_b, map_from_entries(list((feature_level, jaccard_distance))) AS found
    FROM jaccard_exact_pairs
    WHERE entity_a < entity_b AND feature_level IN ('na', 'class', 'line', 'prod')
    GROUP BY ALL
),
compared AS (
    SELECT pairs.*, list_intersect(a.levels, b.levels) AS levels
    FROM pairs
    NATURAL JOIN (SELECT * RENAME (entity_id AS entity_a) FROM presence) AS a
    JOIN (SELECT * RENAME (entity_id AS entity_b) FROM presence) AS b USING (soar_no, season1, entity_b)
)
SELECT
    soar_no, season1, entity_a, entity_b,
    CASE WHEN 'na' IN levels THEN coalesce(found['na'], 1) END AS distance_na,
    CASE WHEN 'class' IN levels THEN coalesce(found['class'], 1) END AS distance_class,
    CASE WHEN 'line' IN levels THEN coalesce(found['line'], 1) END AS distance_line,
    CASE WHEN 'prod' IN levels THEN coalesce(found['prod'], 1) END AS distance_prod
FROM compared
