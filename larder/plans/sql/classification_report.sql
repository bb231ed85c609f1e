-- uses: preprocessed_for_current_model as to_score, scored
WITH classes AS (
    SELECT code, count(*) FILTER (grade = code) AS support,
           coalesce(avg((grade = code)::INT) FILTER (prediction = code), 0) AS precision_score,
           coalesce(avg((prediction = code)::INT) FILTER (grade = code), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM (SELECT grade, prediction, unnest(list_distinct([grade, prediction])) AS code FROM scored)
    GROUP BY code
)
SELECT code::VARCHAR AS report_row, precision_score, recall_score, f1_score, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, avg((grade = prediction)::INT), count(*) FROM scored HAVING count(*) > 0
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
