-- uses: preprocessed_for_every_model as to_score, scored
SELECT model_id, count(*) AS n_rows, avg((prediction = grade)::INT) AS accuracy,
       avg(ln(weight) - scores[grade + 1]) AS log_loss,
       (row_number() OVER (ORDER BY accuracy DESC, model_id))::INT AS model_rank
FROM scored
GROUP BY model_id
