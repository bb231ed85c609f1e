-- uses: preprocessed_for_current_model as to_score, leaves
WITH staged AS (
    SELECT row_id, boost_round, list(score ORDER BY class_code) AS scores, sum(exp(score)) AS weight
    FROM (SELECT *, sum(leaf_value) OVER (PARTITION BY row_id, class_code ORDER BY boost_round) AS score FROM leaves)
    GROUP BY row_id, boost_round
)
SELECT boost_round, avg((list_position(scores, list_max(scores)) - 1 = grade)::INT) AS accuracy,
       avg(ln(weight) - scores[grade + 1]) AS log_loss
FROM staged JOIN to_score USING (row_id)
GROUP BY boost_round
