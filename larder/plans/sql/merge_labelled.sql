-- uses: merged
SELECT product_id, data_year, country, {nutrients}, grade::BIGINT AS nutrition_grade_fr, fat_carb_ratio
FROM merged
WHERE grade IS NOT NULL
