-- uses: fiscal_days
SELECT wk_nbr, row_number() OVER (ORDER BY wk_nbr) AS week_index
FROM (SELECT DISTINCT wk_nbr FROM fiscal_days)
