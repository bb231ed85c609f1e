-- uses: merged
SELECT {nutrients}, fat_carb_ratio FROM merged
