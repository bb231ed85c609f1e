SELECT product_id, file_id, category, {nutrients}, nutrition_grade_fr
FROM (SELECT * FROM raw_foods WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT isnan(COLUMNS('_100g$|^serving_g$'))
