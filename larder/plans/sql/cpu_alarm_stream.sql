SELECT task_id, sampled_at, if(cpu_percent > 40, 'ALARM', 'OK') AS new_state, cpu_percent
FROM (SELECT DISTINCT * FROM task_metrics)
WHERE isfinite(cpu_percent)
QUALIFY new_state <> lag(new_state, 1, 'OK') OVER (PARTITION BY task_id ORDER BY sampled_at)
