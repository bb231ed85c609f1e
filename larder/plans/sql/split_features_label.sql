-- uses: preprocessed
SELECT {nutrients}, fat_carb_ratio, grade::BIGINT AS label FROM preprocessed
