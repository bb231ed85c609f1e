-- uses: dashboard
SELECT window_start, metric, metric_value FROM dashboard
