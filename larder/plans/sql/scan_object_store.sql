SELECT product_id, data_year, country, product_name, {nutrients}, nutrition_grade_fr FROM raw_foods
