-- uses: record_values, preprocessed
SELECT window_start, feature, count(*) AS n_values, avg(value) AS mean_value,
       (mean_value - centre) / nullif(deviation, 0) AS shift
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM record_values
    WHERE value IS NOT NULL
)
LEFT JOIN (
    SELECT feature, avg(value) AS centre, stddev_samp(value) AS deviation
    FROM food_values SEMI JOIN preprocessed USING (row_id)
    GROUP BY feature
) USING (feature)
GROUP BY window_start, feature, centre, deviation
