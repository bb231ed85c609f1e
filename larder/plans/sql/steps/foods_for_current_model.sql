-- uses: foods, current_model
SELECT *, (SELECT model_id FROM current_model) AS model_id FROM foods
