-- uses: measured_values
SELECT product_id, file_id, serving_g, {nutrients}
FROM foods
WHERE row_id NOT IN (SELECT row_id FROM measured_values WHERE is_outlier)
