-- uses: foods_for_current_model as to_score, scored
SELECT *, n_correct / n_rows AS accuracy, sum(n_correct) OVER so_far / sum(n_rows) OVER so_far AS running_accuracy
FROM (
    SELECT delivered_at::DATE AS delivery_day, count(*) AS n_rows, count(*) FILTER (prediction = grade) AS n_correct
    FROM scored
    WHERE grade IS NOT NULL
    GROUP BY 1
)
WINDOW so_far AS (ORDER BY delivery_day)
