SELECT {nutrients}, nutrition_grade_fr FROM raw_foods
