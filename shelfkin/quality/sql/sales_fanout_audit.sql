-- uses: qualifying_lines
WITH lines AS (
    SELECT
        prodirlnbr,
        coalesce(counted_units, 0) AS units,
        (SELECT greatest(count(*), 1) FROM item_master WHERE prd_irl_no = prodirlnbr)
            * (SELECT greatest(count(*), 1) FROM product_seasons WHERE prd_irl_no = prodirlnbr)
            * (SELECT greatest(count(*), 1) FROM facilities WHERE fty_id_no = orignlfcltynbr) AS factor
    FROM qualifying_lines
)
SELECT
    prodirlnbr,
    count(*) AS line_count,
    count(*) FILTER (factor > 1) AS inflated_lines,
    max(factor) AS max_factor,
    sum(units)::BIGINT AS true_units,
    sum(units * factor)::BIGINT AS joined_units
FROM lines
GROUP BY prodirlnbr
HAVING max_factor > 1
