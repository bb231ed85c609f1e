-- uses: foods
-- The values of the nutrients and the serving size, each with the quartiles of its whole column.
SELECT *, isfinite(q3 - q1) AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS is_outlier
FROM (
    SELECT row_id, feature, value,
           quantile_cont(value, 0.25) OVER (PARTITION BY feature) AS q1,
           quantile_cont(value, 0.75) OVER (PARTITION BY feature) AS q3
    FROM foods UNPIVOT (value FOR feature IN (serving_g, {nutrients}))
    WHERE NOT isnan(value)
)
