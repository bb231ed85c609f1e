-- Every leaf as the values that lead to it: per feature, a range from low up to but not including high, and
-- whether a missing value does. NaN sorts above infinity, so it serves as the open upper end.
WITH RECURSIVE paths AS (
    SELECT model_id, boost_round, class_code, node_no,
           repeat(['-inf'::DOUBLE], 8) AS low, repeat(['nan'::DOUBLE], 8) AS high, repeat([true], 8) AS missing
    FROM model_nodes
    WHERE node_no = 0
    UNION ALL
    SELECT model_id, boost_round, class_code, if(goes_left, left_no, right_no),
           [if(i = place AND NOT goes_left, greatest(low[i], threshold), low[i]) FOR i IN range(1, 9)],
           [if(i = place AND goes_left, least(high[i], threshold), high[i]) FOR i IN range(1, 9)],
           [missing[i] AND (i <> place OR missing_left = goes_left) FOR i IN range(1, 9)]
    FROM paths
    JOIN (
        SELECT *, unnest([true, false]) AS goes_left,
               list_position(string_split('{nutrients}, fat_carb_ratio', ', '), feature) AS place
        FROM model_nodes
        WHERE left_no <> -1
    ) USING (model_id, boost_round, class_code, node_no)
)
SELECT model_id, boost_round, class_code, leaf_value, low, high, missing
FROM paths JOIN model_nodes USING (model_id, boost_round, class_code, node_no)
WHERE left_no = -1
