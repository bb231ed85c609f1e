-- uses: merged, foods_for_current_model as to_score, scored
SELECT data_year, country, prediction, count(*) AS n_foods,
       count(*) / sum(count(*)) OVER (PARTITION BY data_year, country) AS share
FROM scored SEMI JOIN merged USING (row_id)
GROUP BY data_year, country, prediction
