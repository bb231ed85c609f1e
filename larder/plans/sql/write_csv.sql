SELECT feature, count(*) AS n_rows, count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
       min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM raw_foods UNPIVOT INCLUDE NULLS (value FOR feature IN ({nutrients}))
GROUP BY feature
