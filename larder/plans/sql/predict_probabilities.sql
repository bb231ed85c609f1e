-- uses: foods_for_current_model as to_score, scored
SELECT product_id, file_id, modified_at, prediction,
       exp(scores[1]) / weight AS p_a, exp(scores[2]) / weight AS p_b, exp(scores[3]) / weight AS p_c,
       exp(scores[4]) / weight AS p_d, exp(scores[5]) / weight AS p_e
FROM scored
