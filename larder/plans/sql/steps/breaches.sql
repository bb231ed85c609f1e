-- uses: dashboard
SELECT * FROM dashboard JOIN alarm_rules USING (metric)
WHERE (direction = 'above' AND metric_value > threshold) OR (direction = 'below' AND metric_value < threshold)
