-- uses: foods
SELECT product_id, file_id, modified_at, grade::BIGINT AS nutrition_grade_fr FROM foods WHERE grade IS NOT NULL
