-- uses: food_values
SELECT product_id, category, {nutrients}
FROM foods
WHERE row_id NOT IN (
    SELECT row_id
    FROM (
        SELECT row_id, value, quantile_cont(value, 0.25) OVER peers AS q1, quantile_cont(value, 0.75) OVER peers AS q3
        FROM food_values
        WINDOW peers AS (PARTITION BY category, feature)
    )
    WHERE isfinite(q3 - q1) AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
)
