-- uses: current_model, foods_for_last_two_models as to_score, scored
SELECT newer.country, older.prediction AS old_prediction, newer.prediction AS new_prediction,
       count(*) AS n_rows, count(DISTINCT newer.product_id) AS n_products
FROM scored AS newer JOIN scored AS older ON newer.row_id = older.row_id AND newer.model_id <> older.model_id
WHERE newer.model_id = (SELECT model_id FROM current_model)
GROUP BY ALL
