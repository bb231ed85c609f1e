-- uses: preprocessed
SELECT *, unnest((SELECT list(model_id) FROM model_versions)) AS model_id FROM preprocessed
