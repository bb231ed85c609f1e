-- uses: calls
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
       count(*) FILTER (in_time) AS n_requests, count(*) FILTER (NOT in_time) AS n_late,
       count(*) FILTER (in_time AND is_error) AS n_errors,
       avg(latency) FILTER (in_time) AS mean_latency_ms, max(latency) FILTER (in_time) AS max_latency_ms
FROM (SELECT *, logged_at <= received_at + INTERVAL 10 MINUTE AS in_time FROM calls)
GROUP BY 1
