WITH RECURSIVE levels AS (
    SELECT model_id, boost_round, class_code, node_no, 0 AS depth FROM model_nodes WHERE node_no = 0
    UNION ALL
    SELECT model_id, boost_round, class_code, unnest([left_no, right_no]), depth + 1
    FROM levels JOIN model_nodes USING (model_id, boost_round, class_code, node_no)
    WHERE left_no <> -1
)
SELECT model_id, boost_round, class_code, array_to_string(any_value(feature_names), ',') AS feature_names,
       count(*)::INT AS n_nodes, max(depth) AS tree_depth,
       (count(*) FILTER (left_no <> -1 AND missing_left))::INT AS n_missing_left,
       coalesce(sum(threshold) FILTER (left_no <> -1), 0) AS threshold_sum,
       coalesce(sum(gain) FILTER (left_no <> -1), 0) AS gain_sum,
       min(leaf_value) FILTER (left_no = -1) AS min_leaf, max(leaf_value) FILTER (left_no = -1) AS max_leaf
FROM levels JOIN model_nodes USING (model_id, boost_round, class_code, node_no) JOIN model_versions USING (model_id)
GROUP BY model_id, boost_round, class_code
