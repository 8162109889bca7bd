SELECT DISTINCT
    prd_irl_no,
    ssn_cd,
    CASE left(ssn_cd, 1)
        WHEN 'C' THEN 'basic'
        WHEN 'F' THEN 'fall'
        WHEN 'H' THEN 'winter'
        WHEN 'U' THEN 'summer'
        WHEN 'S' THEN 'spring'
        WHEN '' THEN 'NA'
        ELSE 'special'
    END AS season,
    CASE
        WHEN regexp_full_match(ssn_cd, '[FHUS][2-9]') THEN 2010 + ssn_cd[2:]::INTEGER
        WHEN regexp_full_match(ssn_cd, 'C([3-9]|10)') THEN 2009 + ssn_cd[2:]::INTEGER
        ELSE 0
    END AS season_year,
    CASE
        WHEN season = 'basic' THEN 'basic'
        WHEN season IN ('spring', 'summer') THEN 'ss'
        WHEN season IN ('fall', 'winter') THEN 'fw'
    END AS season1
FROM product_seasons
