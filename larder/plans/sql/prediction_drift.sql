-- uses: preprocessed, records_for_current_model as to_score, scored
SELECT request_day, code AS grade, count(*) FILTER (prediction = code) AS n_records, n_records / count(*) AS share,
       (SELECT coalesce(avg((grade = code)::INT), 0) FROM preprocessed) AS training_share
FROM (SELECT received_at::DATE AS request_day, prediction, unnest([0, 1, 2, 3, 4]) AS code FROM scored)
GROUP BY request_day, code
