-- uses: bodies
-- The last value of each known key in each record.
SELECT request_id, record_no, key, type,
       CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN value::VARCHAR::DOUBLE END AS number
FROM (SELECT request_id, generate_subscripts(objects, 1) - 1 AS record_no, unnest(objects) AS record FROM bodies),
     json_each(record)
WHERE list_contains(string_split('{nutrients}, fat_carb_ratio', ', '), key)
QUALIFY id = max(id) OVER (PARTITION BY request_id, record_no, key)
