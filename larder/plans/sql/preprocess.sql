-- uses: preprocessed
SELECT product_id, {nutrients}, grade::BIGINT AS nutrition_grade_fr, fat_carb_ratio FROM preprocessed
