-- uses: calls, records
UNPIVOT (
    SELECT *
    FROM (
        SELECT date_trunc('hour', received_at) AS window_start, count(*)::DOUBLE AS request_count,
               avg(is_error::DOUBLE) AS error_rate, avg(latency) AS mean_latency_ms, max(latency) AS max_latency_ms
        FROM calls GROUP BY 1
    )
    FULL JOIN (
        SELECT date_trunc('hour', sampled_at) AS window_start, avg(cpu_percent) AS mean_cpu_percent
        FROM (SELECT DISTINCT * FROM task_metrics) WHERE isfinite(cpu_percent) GROUP BY 1
    ) USING (window_start)
    FULL JOIN (
        SELECT date_trunc('hour', received_at) AS window_start,
               avg(sugars_100g) AS mean_sugars, avg(sodium_100g) AS mean_sodium
        FROM records GROUP BY 1
    ) USING (window_start)
) ON COLUMNS(* EXCLUDE (window_start)) INTO NAME metric VALUE metric_value
