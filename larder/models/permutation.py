"""Permutation importance: the drop in model accuracy when one feature's values are randomly permuted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    first,
    get,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from larder.functions.values import column
from larder.models.scoring import Predictor, align_features
from larder.operators.sampling import DEFAULT_SEED, RANDOM_KEY, with_random_key
from larder.session import get_shuffle_partitions

ROWS_PER_RING = 256


def permutation_importance(
    predictor: Predictor, df: DataFrame, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return (feature, base_accuracy, shuffled_accuracy, accuracy_drop) per feature, or no rows if `df` is empty.

    Rows are randomly assigned to small buckets (rings), and values are cyclically shifted by one row within each
    bucket. This gives a permutation in which a row is equally likely to receive any other row's value. It costs one
    evenly distributed shuffle and avoids a global sort or self-join.
    """
    feature_names = predictor.model.feature_names
    features_df = align_features(df, feature_names, keep=[label_col])
    n_rings = max(1, features_df.count() // ROWS_PER_RING)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    bucketed_df = (
        with_random_key(features_df, seed)
        .withColumn("_ring", pmod(RANDOM_KEY, lit(n_rings)))
        .repartition(n_partitions, "_ring")
    )
    window = Window.partitionBy("_ring").orderBy(RANDOM_KEY)
    features = struct(*map(column, feature_names))
    paired_df = bucketed_df.withColumn(
        "_donor", coalesce(lead(features).over(window), first(features).over(window))
    )

    # Variant -1 is the unchanged baseline row; variant i has feature i permuted.
    variants_df = paired_df.withColumn(
        "_variant", explode(sequence(lit(-1), lit(len(feature_names) - 1)))
    ).withColumns(
        {
            name: when(col("_variant") == i, col("_donor")[name]).otherwise(
                column(name)
            )
            for i, name in enumerate(feature_names)
        }
    )
    is_correct = (predictor.prediction(variants_df) == column(label_col)).cast("int")
    scored_df = variants_df.select("_variant", is_correct.alias("correct"))
    accuracy_df = scored_df.groupBy("_variant").agg(avg("correct").alias("accuracy"))
    base_accuracy = first("accuracy").over(Window.orderBy("_variant"))
    return (
        accuracy_df.withColumn("base_accuracy", base_accuracy)
        .filter("_variant >= 0")
        .select(
            get(lit(list(feature_names)), "_variant").alias("feature"),
            "base_accuracy",
            col("accuracy").alias("shuffled_accuracy"),
            expr("base_accuracy - accuracy AS accuracy_drop"),
        )
    )
