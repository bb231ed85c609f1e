-- uses: breaches
WITH numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY rule_id ORDER BY window_start) AS run_no
    FROM (
        SELECT *, window_start - INTERVAL 1 HOUR
                  IS DISTINCT FROM lag(window_start) OVER (PARTITION BY rule_id ORDER BY window_start) AS starts_run
        FROM breaches
    )
)
SELECT rule_id, min(window_start) AS started_at, started_at + to_hours(min_hours) AS raised_at,
       max(window_start) + INTERVAL 1 HOUR AS ended_at, count(*)::INT AS n_hours,
       if(direction = 'above', max(metric_value), min(metric_value)) AS worst_value
FROM numbered
GROUP BY rule_id, direction, min_hours, run_no
HAVING count(*) >= min_hours
