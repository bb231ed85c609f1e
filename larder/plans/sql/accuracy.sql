-- uses: preprocessed_for_current_model as to_score, scored
SELECT count(*) AS n_rows, count(*) FILTER (prediction = grade) AS n_correct, avg((prediction = grade)::INT) AS accuracy
FROM scored
