-- uses: foods
SELECT product_id, file_id, modified_at, fat_100g, carbohydrates_100g, fat_carb_ratio FROM foods
