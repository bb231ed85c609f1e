-- uses: calls
SELECT task_id, window_start, coalesce(n_requests, 0) AS n_requests, coalesce(peak, 0) AS peak_per_second,
       mean_cpu_percent, max_memory_mib, coalesce(mean_cpu_percent > 40 OR peak > 400, false) AS over_target
FROM (
    SELECT task_id, date_trunc('hour', received_at) AS window_start, count(*) AS n_requests, max(in_second) AS peak
    FROM (SELECT *, count(*) OVER (PARTITION BY task_id, date_trunc('second', received_at)) AS in_second FROM calls)
    WHERE task_id IS NOT NULL
    GROUP BY 1, 2
)
FULL JOIN (
    SELECT task_id, date_trunc('hour', sampled_at) AS window_start,
           avg(cpu_percent) FILTER (isfinite(cpu_percent)) AS mean_cpu_percent, max(memory_mib) AS max_memory_mib
    FROM (SELECT DISTINCT * FROM task_metrics)
    GROUP BY 1, 2
) USING (task_id, window_start)
