-- uses: purchase_features
SELECT *
FROM purchase_features
JOIN (SELECT DISTINCT soar_no, div_no FROM business_units) USING (div_no)
WHERE soar_no BETWEEN 101 AND 105 AND season1 IN ('basic', 'ss', 'fw')
