-- uses: foods_for_current_model as to_score, scored
SELECT DISTINCT ON (product_id) product_id, modified_at, delivered_at, prediction
FROM scored
ORDER BY product_id, modified_at DESC NULLS LAST, delivered_at DESC, prediction DESC
