-- uses: foods_for_current_model as to_score, scored
SELECT product_id, file_id, modified_at, prediction FROM scored
