-- uses: leaves
-- The rows of to_score with their class scores and the first class that has the highest one.
SELECT *, list_position(scores, list_max(scores)) - 1 AS prediction, list_sum([exp(each) FOR each IN scores]) AS weight
FROM to_score
LEFT JOIN (
    SELECT row_id, model_id, list(score ORDER BY class_code) AS scores
    FROM (SELECT row_id, model_id, class_code, sum(leaf_value) AS score FROM leaves GROUP BY ALL)
    GROUP BY ALL
) USING (row_id, model_id)
