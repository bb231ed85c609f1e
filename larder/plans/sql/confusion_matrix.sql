-- uses: outlying_values, foods_for_current_model as to_score, scored
WITH cells AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS prediction
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS grade FROM (SELECT unnest(['clean', 'outlier', 'missing']) AS row_kind))
), judged AS (
    SELECT row_id, grade, prediction,
           CASE WHEN n_missing > 0 THEN 'missing'
                WHEN row_id IN (SELECT row_id FROM outlying_values) THEN 'outlier'
                ELSE 'clean' END AS row_kind
    FROM scored
)
SELECT row_kind, grade, prediction, count(row_id) AS n_rows,
       coalesce(n_rows / nullif(sum(n_rows) OVER (PARTITION BY row_kind, grade), 0), 0) AS share
FROM cells LEFT JOIN judged USING (row_kind, grade, prediction)
GROUP BY row_kind, grade, prediction
