-- Every raw food with a row id, its ratio, its grade code and its number of missing nutrients.
SELECT row_number() OVER () AS row_id, * EXCLUDE (ingredients_text),
       fat_100g / nullif(carbohydrates_100g + 1e-6, 0) AS fat_carb_ratio,
       list_position(['a', 'b', 'c', 'd', 'e'], lower(nutrition_grade_fr)) - 1 AS grade,
       len([value FOR value IN [{nutrients}] IF value IS NULL OR isnan(value)])::INT AS n_missing
FROM raw_foods
