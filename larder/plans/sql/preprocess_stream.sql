-- uses: fences
WITH delivered AS (
    SELECT row_number() OVER () AS row_id, *,
           list_position(['a', 'b', 'c', 'd', 'e'], lower(nutrition_grade_fr)) - 1 AS grade
    FROM resent_foods
)
SELECT product_id, file_id, {nutrients}, grade::BIGINT AS nutrition_grade_fr,
       fat_100g / nullif(carbohydrates_100g + 1e-6, 0) AS fat_carb_ratio
FROM delivered
WHERE grade IS NOT NULL AND row_id NOT IN (
    SELECT row_id
    FROM (SELECT * FROM delivered UNPIVOT INCLUDE NULLS (value FOR feature IN ({nutrients})))
    LEFT JOIN fences USING (feature)
    WHERE value IS NULL OR isnan(value) OR value < lower_fence OR value > upper_fence
)
