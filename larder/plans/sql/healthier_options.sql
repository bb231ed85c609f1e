-- uses: foods_for_current_model as to_score, scored
SELECT country, category,
       (row_number() OVER (PARTITION BY country, category ORDER BY prediction, sugars_100g, product_id))::INT
           AS option_rank,
       product_id, prediction, sugars_100g
FROM (
    SELECT country, category, product_id, max(prediction) AS prediction, max(sugars_100g) AS sugars_100g
    FROM scored
    WHERE category <> '' AND len([value FOR value IN [{nutrients}] IF isfinite(value) AND value >= 0]) = 7
    GROUP BY country, category, product_id
)
QUALIFY option_rank <= 3
