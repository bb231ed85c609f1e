-- uses: records
SELECT *, received_at::DATE AS request_day,
       received_at::DATE - (SELECT min(received_at::DATE) FROM records) < 7 AS in_baseline
FROM records UNPIVOT INCLUDE NULLS (value FOR feature IN ({nutrients}))
