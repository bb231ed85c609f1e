-- uses: file_values
SELECT * FROM foods WHERE n_missing = 0 AND row_id NOT IN (SELECT row_id FROM file_values WHERE is_outlier)
