-- uses: records_for_current_model as to_score, scored
SELECT request_id, status, n_records,
       '[' || string_agg('{"prediction":' || prediction || '}', ',' ORDER BY record_no) || ']' AS response
FROM requests LEFT JOIN scored USING (request_id)
WHERE endpoint = '/batch_predict'
GROUP BY request_id, status, n_records
