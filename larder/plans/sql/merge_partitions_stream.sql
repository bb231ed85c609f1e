-- uses: merged
SELECT data_year, country, file_id, product_id, {nutrients}, fat_carb_ratio FROM merged
