-- uses: index_mapping
SELECT feature_level, soar_no, max(index) + 1 AS dimension
FROM index_mapping
WHERE kind = 'product'
GROUP BY ALL
