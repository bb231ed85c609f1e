-- uses: foods_for_current_model as to_score, scored
SELECT coalesce(brand, '') AS brand, count(*) AS n_rows,
       count(*) FILTER (prediction > grade) AS n_flattering, count(*) FILTER (prediction < grade) AS n_modest,
       avg(prediction - grade) AS mean_gap, max(prediction - grade) AS max_gap
FROM scored
WHERE n_missing = 0 AND grade IS NOT NULL
GROUP BY 1
