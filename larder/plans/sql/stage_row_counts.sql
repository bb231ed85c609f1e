-- uses: preprocessed
WITH complete AS (SELECT * FROM foods WHERE n_missing = 0 AND nutrition_grade_fr IS NOT NULL),
     inside AS (SELECT * FROM complete ANTI JOIN outlying_values USING (row_id))
SELECT 0 AS step_no, 'loaded' AS stage, count(*) AS n_rows FROM foods
UNION ALL SELECT 1, 'drop_missing', count(*) FROM complete
UNION ALL SELECT 2, 'remove_outliers', count(*) FROM inside
UNION ALL SELECT 3, 'ratio_feature', count(*) FROM inside
UNION ALL SELECT 4, 'encode_labels', count(*) FROM preprocessed
