-- uses: food_values
-- The values of complete rows, with the quartiles of their own file.
SELECT *, isfinite(q3 - q1) AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS is_outlier
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER own_file AS q1, quantile_cont(value, 0.75) OVER own_file AS q3
    FROM food_values
    WHERE n_missing = 0
    WINDOW own_file AS (PARTITION BY data_year, country, file_id, feature)
)
