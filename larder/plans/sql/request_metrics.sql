-- uses: calls
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start, route, count(*) AS n_requests,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS n_client_errors,
       count(*) FILTER (status_code IS NULL OR status_code >= 500) AS n_server_errors,
       avg(is_error::INT) AS error_rate, avg(latency) AS mean_latency_ms, max(latency) AS max_latency_ms
FROM calls
GROUP BY 1, 2
