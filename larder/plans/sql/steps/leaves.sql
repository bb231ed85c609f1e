-- uses: leaf_ranges
-- The leaf that each row of to_score reaches in each tree of the model that the row names.
SELECT row_id, model_id, boost_round, class_code, leaf_value
FROM (SELECT row_id, model_id, [if(isnan(x), NULL, x) FOR x IN [{nutrients}, fat_carb_ratio]] AS value FROM to_score)
JOIN leaf_ranges USING (model_id)
WHERE coalesce(low[1] <= value[1] AND value[1] < high[1], missing[1])
  AND coalesce(low[2] <= value[2] AND value[2] < high[2], missing[2])
  AND coalesce(low[3] <= value[3] AND value[3] < high[3], missing[3])
  AND coalesce(low[4] <= value[4] AND value[4] < high[4], missing[4])
  AND coalesce(low[5] <= value[5] AND value[5] < high[5], missing[5])
  AND coalesce(low[6] <= value[6] AND value[6] < high[6], missing[6])
  AND coalesce(low[7] <= value[7] AND value[7] < high[7], missing[7])
  AND coalesce(low[8] <= value[8] AND value[8] < high[8], missing[8])
