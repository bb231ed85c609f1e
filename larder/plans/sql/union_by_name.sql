SELECT product_id, country, {nutrients}, salt_100g, nutrition_grade_fr
FROM (SELECT * FROM raw_foods UNION ALL BY NAME SELECT * FROM legacy_foods)
