-- uses: breaches
SELECT rule_id, window_start, metric, metric_value, threshold FROM breaches
