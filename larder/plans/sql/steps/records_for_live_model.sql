-- uses: records
SELECT *, (
    SELECT model_id
    FROM model_versions
    WHERE deployed_at <= received_at
    ORDER BY deployed_at DESC, model_id DESC
    LIMIT 1
) AS model_id
FROM records
