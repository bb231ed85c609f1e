-- uses: measured_values
SELECT feature, count(*) AS n_values,
       CASE WHEN isfinite(q1) THEN q1 END AS q1,
       CASE WHEN isfinite(q3) THEN q3 END AS q3,
       CASE WHEN isfinite(q3 - q1) THEN q1 - 1.5 * (q3 - q1) END AS lower_fence,
       CASE WHEN isfinite(q3 - q1) THEN q3 + 1.5 * (q3 - q1) END AS upper_fence,
       count(*) FILTER (is_outlier) AS n_outside
FROM measured_values
GROUP BY feature, q1, q3
