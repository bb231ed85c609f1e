-- uses: preprocessed_for_current_model as to_score, scored
SELECT data_year, country, sum(n_true)::BIGINT AS n_rows, sum(n_hits)::BIGINT AS n_correct,
       n_correct / n_rows AS accuracy, avg(2 * n_hits / (n_true + n_predicted)) AS macro_f1
FROM (
    SELECT data_year, country, count(*) FILTER (grade = code) AS n_true,
           count(*) FILTER (prediction = code) AS n_predicted, count(*) FILTER (grade = prediction) AS n_hits
    FROM (SELECT *, unnest(list_distinct([grade, prediction])) AS code FROM scored)
    GROUP BY data_year, country, code
)
GROUP BY data_year, country
