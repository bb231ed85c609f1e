-- uses: preprocessed
WITH faults AS (
    SELECT row_id, 1 AS test_no, 'missing' AS reason, feature
    FROM foods UNPIVOT INCLUDE NULLS (value FOR feature IN ({nutrients}))
    WHERE value IS NULL OR isnan(value)
    UNION ALL SELECT row_id, 1, 'missing', 'nutrition_grade_fr' FROM foods WHERE nutrition_grade_fr IS NULL
    UNION ALL SELECT row_id, 2, 'outlier', feature FROM outlying_values
    UNION ALL SELECT row_id, 3, 'invalid_grade', 'nutrition_grade_fr' FROM foods WHERE grade IS NULL
)
SELECT product_id, file_id, modified_at, reason,
       string_agg(feature, ',' ORDER BY strpos('{nutrients}, nutrition_grade_fr', feature)) AS bad_columns
FROM foods JOIN (SELECT * FROM faults QUALIFY test_no = min(test_no) OVER (PARTITION BY row_id)) USING (row_id)
GROUP BY row_id, product_id, file_id, modified_at, reason
