-- uses: calls
SELECT received_at::DATE AS request_day, route, count(*) AS n_requests, quantile_cont(latency, 0.5) AS p50_ms,
       quantile_cont(latency, 0.95) AS p95_ms, quantile_cont(latency, 0.99) AS p99_ms
FROM calls
WHERE latency IS NOT NULL
GROUP BY 1, 2
