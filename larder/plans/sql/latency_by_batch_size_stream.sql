-- uses: requests, calls
SELECT requests.endpoint, coalesce(n_records, 0) AS n_records, count(*) AS n_requests, count(is_error) AS n_logged,
       count(*) FILTER (is_error) AS n_errors, avg(latency) AS mean_latency_ms
FROM requests LEFT JOIN calls USING (request_id)
GROUP BY 1, 2
