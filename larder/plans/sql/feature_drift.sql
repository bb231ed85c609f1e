-- uses: record_values
SELECT request_day, feature, count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean_value,
       baseline_mean, mean_value / nullif(baseline_mean, 0) AS mean_ratio
FROM record_values
JOIN (SELECT feature, avg(value) FILTER (in_baseline) AS baseline_mean FROM record_values GROUP BY 1) USING (feature)
GROUP BY request_day, feature, baseline_mean
