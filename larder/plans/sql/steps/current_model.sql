SELECT * FROM model_versions ORDER BY deployed_at DESC, model_id DESC LIMIT 1
