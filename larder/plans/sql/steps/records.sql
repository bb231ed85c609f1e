-- uses: requests
SELECT row_number() OVER () AS row_id, request_id, record_no::INT AS record_no, received_at, client_id, {nutrients},
       coalesce(fat_carb_ratio, fat_100g / nullif(carbohydrates_100g + 1e-6, 0)) AS fat_carb_ratio
FROM (SELECT *, unnest(range(n_records)) AS record_no FROM requests WHERE status = 'ok')
LEFT JOIN (
    PIVOT fields ON key IN ({nutrients}, fat_carb_ratio) USING first(number) GROUP BY request_id, record_no
) USING (request_id, record_no)
