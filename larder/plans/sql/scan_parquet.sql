SELECT product_id, file_id, modified_at, product_name, {nutrients}, nutrition_grade_fr FROM raw_foods
