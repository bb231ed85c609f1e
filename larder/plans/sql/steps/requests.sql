-- uses: fields
SELECT bodies.* EXCLUDE (objects, body), len(objects)::INT AS n_records,
       CASE WHEN objects IS NULL THEN 'malformed'
            WHEN coalesce(n_nutrients, 0) < 7 THEN 'absent_feature'
            WHEN has_bad_value THEN 'bad_value'
            ELSE 'ok' END AS status
FROM bodies
LEFT JOIN (
    SELECT request_id,
           count(DISTINCT key) FILTER (key <> 'fat_carb_ratio') AS n_nutrients,
           bool_or(type <> 'NULL' AND NOT coalesce(isfinite(number), false)) AS has_bad_value
    FROM fields
    GROUP BY request_id
) USING (request_id)
