-- uses: foods
SELECT product_id, file_id, modified_at, nutrition_grade_fr FROM foods WHERE grade IS NOT NULL
