-- uses: feature_tables_sweep
SELECT *
FROM feature_tables_sweep
WHERE feature_level = 'class'
