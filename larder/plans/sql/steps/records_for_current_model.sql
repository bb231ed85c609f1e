-- uses: records, current_model
SELECT *, (SELECT model_id FROM current_model) AS model_id FROM records
