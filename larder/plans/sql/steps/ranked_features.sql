-- uses: importances, current_model
SELECT feature, importance, (row_number() OVER (ORDER BY importance DESC, feature))::INT AS importance_rank
FROM importances SEMI JOIN current_model USING (model_id)
