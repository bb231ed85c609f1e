-- uses: record_values, fences
SELECT client_id, count(DISTINCT request_id) AS n_requests, count(*) FILTER (status <> 'ok') AS n_refused,
       count(row_id) AS n_records, count(*) FILTER (is_incomplete) AS n_incomplete,
       count(*) FILTER (is_outlying) AS n_outlying, n_outlying / nullif(count(row_id), 0) AS outlier_rate
FROM requests
LEFT JOIN (
    SELECT request_id, row_id, bool_or(value IS NULL) AS is_incomplete,
           bool_or(value < lower_fence OR value > upper_fence) AS is_outlying
    FROM record_values LEFT JOIN fences USING (feature)
    GROUP BY request_id, row_id
) USING (request_id)
GROUP BY client_id
