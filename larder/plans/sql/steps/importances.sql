SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (PARTITION BY model_id), 0), 0) AS importance
FROM (
    SELECT model_id, feature, count(gain) AS n_splits, coalesce(avg(gain), 0) AS mean_gain
    FROM (SELECT model_id, unnest(feature_names) AS feature FROM model_versions)
    LEFT JOIN (SELECT * FROM model_nodes WHERE left_no <> -1) USING (model_id, feature)
    GROUP BY ALL
)
