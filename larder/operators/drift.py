"""Feature and prediction drift metrics for the grading service.

Records are aggregated by day first, so the size of each window partition is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    ln,
    struct,
    to_date,
    try_divide,
    when,
)

from larder.functions.values import column, is_complete, quoted, safe_divide
from larder.operators.outliers import Fences, is_outlier
from larder.operators.quantiles import unpivot_to_series, order_statistics
from larder.operators.requests import explode_records
from larder.schema import GRADE_CODES, NUTRIENTS
from larder.workspace import materialize

BASELINE_DAYS = 7
# Values are bucketed by the baseline's deciles; nulls go in one extra bucket.
VALUE_BUCKETS = 10


def mean_drift(
    records: DataFrame,
    nutrients: Sequence[str] = NUTRIENTS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compare each nutrient's daily mean with its mean over the first `baseline_days` calendar days."""
    daily_df = _aggregate_by_day_and_nutrient(
        records.withColumn("request_day", to_date("received_at")),
        {
            name: f"count({value}) AS n_values, count_if({value} IS NULL) AS n_missing, sum({value}) AS total"
            for name, value in zip(nutrients, map(quoted, nutrients))
        },
    )
    feature_window = Window.partitionBy("feature")
    day_offset = datediff("request_day", F.min("request_day").over(feature_window))
    daily_df = daily_df.withColumn("in_baseline", day_offset < baseline_days)
    baseline_mean = try_divide(
        *(_baseline_sum(col(name)) for name in ("total", "n_values"))
    )
    return (
        daily_df.withColumns(
            {
                "mean_value": try_divide("total", "n_values"),
                "baseline_mean": baseline_mean,
            }
        )
        .withColumn("mean_ratio", try_divide("mean_value", "baseline_mean"))
        .drop("total", "in_baseline")
    )


def distribution_drift(
    records: DataFrame,
    nutrients: Sequence[str] = NUTRIENTS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compute each nutrient's daily population stability index against deciles of the first `baseline_days` days."""
    value_cols = [column(name) for name in nutrients]
    values_df = materialize(
        records.select(to_date("received_at").alias("request_day"), *value_cols),
        "records",
    )
    in_baseline = (
        datediff("request_day", lit(values_df.agg(F.min("request_day")).first()[0]))
        < baseline_days
    )
    deciles = order_statistics(
        unpivot_to_series(values_df.filter(in_baseline), value_cols), _decile_ranks
    )

    def bucketize(index: int, name: str) -> Column:
        ranks = _decile_ranks(deciles[index].count) if index in deciles else []
        edges_below = " + ".join(
            f"int({quoted(name)} > double('{deciles[index].at[rank]}'))"
            for rank in ranks
        )
        return expr(
            f"if({quoted(name)} IS NULL, {VALUE_BUCKETS}, {edges_below or 0})"
        ).alias(name)

    buckets = range(VALUE_BUCKETS + 1)
    counts_df = (
        values_df.select(
            "request_day",
            *(bucketize(index, name) for index, name in enumerate(nutrients)),
        )
        .unpivot("request_day", None, "feature", "bucket")
        .groupBy("request_day", "feature")
        .agg(
            F.count("*").alias("n_records"),
            *(expr(f"count_if(bucket = {i}) AS n_{i}") for i in buckets),
        )
        .withColumn("in_baseline", in_baseline)
    )

    def compute_psi_term(count: Column) -> Column:
        daily_share = (count + 1) / (col("n_records") + len(buckets))
        baseline_share = (_baseline_sum(count) + 1) / (
            _baseline_sum(col("n_records")) + len(buckets)
        )
        return (daily_share - baseline_share) * ln(daily_share / baseline_share)

    psi = sum(compute_psi_term(col(f"n_{i}")) for i in buckets)
    return counts_df.select(
        "request_day", "feature", "n_records", psi.alias("stability_index")
    )


def prediction_drift(scored: DataFrame, training: DataFrame, label: str) -> DataFrame:
    """Compare the daily distribution of predicted grades with the grade distribution of the training data."""
    mix = training.agg(
        *(
            safe_divide(count_if(column(label) == code), F.count("*"))
            for code in GRADE_CODES
        )
    ).first()
    grade_stats = (
        struct(
            lit(code).alias("grade"),
            expr(f"count_if(prediction = {code}) AS n_records"),
            expr(f"count_if(prediction = {code}) / count(*) AS share"),
            lit(training_share).alias("training_share"),
        )
        for code, training_share in zip(GRADE_CODES, mix)
    )
    daily_df = scored.groupBy(to_date("received_at").alias("request_day")).agg(
        array(*grade_stats).alias("grades")
    )
    return daily_df.select("request_day", inline("grades"))


def client_data_quality(validated_requests: DataFrame, fences: Fences) -> DataFrame:
    """Count rejected requests, incomplete records and records outside the training data's fences, per client."""
    records = explode_records(validated_requests, ["client_id"], keep_refused=True)
    is_record = col("record_no").isNotNull()
    return (
        records.groupBy("client_id")
        .agg(
            count_if(coalesce("record_no", lit(0)) == 0).alias("n_requests"),
            count_if(~is_record).alias("n_refused"),
            count_if(is_record).alias("n_records"),
            count_if(is_record & ~is_complete(records, fences)).alias("n_incomplete"),
            count_if(is_outlier(fences)).alias("n_outlying"),
        )
        .withColumn("outlier_rate", try_divide("n_outlying", "n_records"))
    )


def _aggregate_by_day_and_nutrient(
    records: DataFrame, agg_exprs: dict[str, str]
) -> DataFrame:
    """Aggregate all nutrients in one pass, then unpivot to one row per day and nutrient."""
    structs = (
        struct(lit(name).alias("feature"), expr(f"struct({sql}) AS figures"))
        for name, sql in agg_exprs.items()
    )
    daily_df = records.groupBy("request_day").agg(array(*structs).alias("nutrients"))
    return daily_df.select("request_day", inline("nutrients")).select(
        "request_day", "feature", "figures.*"
    )


def _baseline_sum(daily_metric: Column) -> Column:
    return F.sum(when(col("in_baseline"), daily_metric)).over(
        Window.partitionBy("feature")
    )


def _decile_ranks(count: int) -> list[int]:
    return [-(-edge * count // VALUE_BUCKETS) - 1 for edge in range(1, VALUE_BUCKETS)]
