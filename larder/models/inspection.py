"""Feature importance and tree statistics computed from node tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

from larder.functions.values import safe_divide


def gain_importance(
    nodes_df: DataFrame, features_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the split count, mean gain and normalized mean gain to each (`by`..., feature) row of `features_df`.

    The `by` columns identify the model when the inputs contain several. Features with no splits get zeros.
    """
    join_keys = [*by, "feature"]
    splits_df = nodes_df.filter("left_no >= 0")
    split_stats_df = splits_df.groupBy(*join_keys).agg(
        count("*").alias("n_splits"), avg("gain").alias("mean_gain")
    )
    return (
        features_df.join(split_stats_df, join_keys, "left")
        .fillna(0, ["n_splits", "mean_gain"])
        .withColumn(
            "importance",
            safe_divide("mean_gain", F.sum("mean_gain").over(Window.partitionBy(*by))),
        )
    )


def rank_features(
    nodes_df: DataFrame, feature_names: Sequence[str], top_n: int | None = None
) -> DataFrame:
    """Return (feature, importance, importance_rank) for one model, ranked by descending importance, then by name.

    A `top_n` of None or 0 keeps all features. Importances are not renormalized after filtering.
    """
    if top_n is not None and top_n < 0:
        raise ValueError(f"top_n must not be negative, not {top_n}")
    features_df = nodes_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(feature_names))).alias("feature")
    )
    rank = row_number().over(Window.orderBy(desc("importance"), "feature"))
    ranked_df = gain_importance(nodes_df, features_df).select(
        "feature", "importance", rank.alias("importance_rank")
    )
    return ranked_df.filter(col("importance_rank") <= top_n) if top_n else ranked_df


def describe_trees(nodes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return summary statistics per tree, sufficient to verify that a copy of a model is complete."""
    is_split = col("left_no") >= 0
    children_entry = when(is_split, struct("node_no", array("left_no", "right_no")))
    trees_df = nodes_df.groupBy(*by, "boost_round", "class_code").agg(
        count("*").cast("int").alias("n_nodes"),
        map_from_entries(collect_list(children_entry)).alias("children"),
        count_if(is_split & col("missing_left")).cast("int").alias("n_missing_left"),
        F.sum(when(is_split, col("threshold")).otherwise(0.0)).alias("threshold_sum"),
        F.sum(when(is_split, col("gain")).otherwise(0.0)).alias("gain_sum"),
        F.min(when(~is_split, col("leaf_value"))).alias("min_leaf"),
        F.max(when(~is_split, col("leaf_value"))).alias("max_leaf"),
    )
    # Traverse breadth-first, counting levels that contain a split. The split count is an upper bound on the depth.
    depth = expr("""aggregate(
             map_keys(children),
             named_struct('level', CAST(array(0) AS array<int>), 'depth', 0),
             (walk, step) -> named_struct(
               'level', flatten(transform(walk.level, node -> coalesce(try_element_at(children, node), array()))),
               'depth', walk.depth + int(exists(walk.level, node -> try_element_at(children, node) IS NOT NULL))),
             walk -> walk.depth)""")
    return trees_df.withColumn("children", depth).withColumnRenamed(
        "children", "tree_depth"
    )
