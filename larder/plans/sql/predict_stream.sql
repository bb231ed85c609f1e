-- uses: records_for_current_model as to_score, scored
SELECT request_id, status, prediction, '{"prediction":' || prediction || '}' AS response
FROM requests LEFT JOIN scored USING (request_id)
WHERE endpoint = '/predict'
