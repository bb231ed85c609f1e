-- uses: foods
SELECT *, unnest((SELECT list(model_id ORDER BY deployed_at DESC, model_id DESC)[:2] FROM model_versions)) AS model_id
FROM foods
