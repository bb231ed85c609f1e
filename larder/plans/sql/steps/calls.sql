SELECT DISTINCT *,
       CASE WHEN endpoint IN ('/predict', '/batch_predict', '/health') THEN endpoint ELSE 'other' END AS route,
       CASE WHEN isfinite(latency_ms) AND latency_ms >= 0 THEN latency_ms END AS latency,
       status_code IS NULL OR status_code >= 400 AS is_error
FROM access_log
