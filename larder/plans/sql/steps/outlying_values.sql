-- uses: fences
SELECT row_id, feature FROM food_values JOIN fences USING (feature) WHERE value < lower_fence OR value > upper_fence
