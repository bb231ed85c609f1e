-- uses: food_values
-- The fences of preprocessing, from the rows that have all nutrients and some grade. Only finite ones are listed.
SELECT feature, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM food_values
    WHERE n_missing = 0 AND nutrition_grade_fr IS NOT NULL
    GROUP BY feature
)
WHERE isfinite(q3 - q1)
