-- uses: foods_for_current_model as to_score, scored
SELECT product_id, file_id, modified_at, 'ABCDE'[coalesce(grade, prediction) + 1] AS grade_letter,
       if(grade IS NULL, 'predicted', 'declared') AS grade_source, n_missing
FROM scored
