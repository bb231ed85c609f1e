"""Traffic, latency and load metrics for the grading service. Redelivered rows are deduplicated throughout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    lit,
    minute,
    percentile_approx,
    second,
    to_date,
    when,
)

from larder.functions.traffic import (
    truncate_to_hour,
    is_error,
    is_server_error,
    valid_latency,
    route,
)
from larder.functions.values import finite_or_null
from larder.operators.joins import GROUP_ROWS
from larder.operators.quantiles import group_quantiles
from larder.workspace import materialize

# Per-container thresholds above which the service scales out.
CPU_TARGET_PERCENT = 40
REQUESTS_PER_SECOND_TARGET = 400

# Dashboard metrics that track the graded foods, mapped to the nutrient that each one averages.
NUTRIENT_METRICS = {"mean_sugars": "sugars_100g", "mean_sodium": "sodium_100g"}

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def request_metrics(log: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Aggregate request counts, errors and latency per time window and route."""
    requests = _deduplicate_requests(
        log, "received_at", "status_code", route().alias("route"), _latency()
    )
    return (
        requests.groupBy(F.window("received_at", window), "route")
        .agg(
            count("*").alias("n_requests"),
            count_if(is_error() & ~is_server_error()).alias("n_client_errors"),
            count_if(is_server_error()).alias("n_server_errors"),
            (count_if(is_error()) / count("*")).alias("error_rate"),
            avg("latency_ms").alias("mean_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute exact median and tail latency per day and route."""
    keys = ["request_day", "route"]
    valid_latency_rows = log.filter(valid_latency().isNotNull())
    day = to_date("received_at").alias("request_day")
    requests = _deduplicate_requests(
        valid_latency_rows, day, route().alias("route"), "latency_ms"
    )
    latencies = materialize(requests, "latencies")
    quantiles = group_quantiles(
        latencies, ["latency_ms"], list(LATENCY_PERCENTILES.values()), keys
    )
    return quantiles.select(
        *keys, col(GROUP_ROWS).alias("n_requests"), *_percentile_columns()
    )


def estimated_latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute approximate median and tail latency per hour, per day and overall, in a single scan."""
    valid_latency_rows = log.filter(valid_latency().isNotNull())
    requests = _deduplicate_requests(
        valid_latency_rows, truncate_to_hour("received_at").alias("hour"), "latency_ms"
    )
    day_start = to_date("hour").cast("timestamp_ntz")
    grain = (
        when(grouping("hour") == 0, "hour")
        .when(grouping("day") == 0, "day")
        .otherwise("all")
    )
    periods = (
        requests.withColumns({"day": day_start, "midnight": day_start})
        .rollup("day", "hour")
        .agg(
            grain.alias("grain"),
            F.min("midnight").alias("first_midnight"),
            count("*").alias("n_requests"),
            percentile_approx(
                "latency_ms", list(LATENCY_PERCENTILES.values()), SKETCH_ACCURACY
            ).alias("quantiles"),
        )
    )
    period_start = coalesce("hour", "first_midnight").alias("period_start")
    return periods.select("grain", period_start, "n_requests", *_percentile_columns())


def task_load(log: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate hourly requests, peak request rate, CPU and memory per container, flagging load over target."""
    keys = ["task_id", "window_start"]
    second_of_hour = minute("received_at") * 60 + second("received_at")
    served_requests = log.filter(col("task_id").isNotNull())
    traffic = (
        _deduplicate_requests(
            served_requests,
            "task_id",
            truncate_to_hour("received_at").alias("window_start"),
            second_of_hour.alias("second"),
        )
        .groupBy(*keys, "second")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_requests"), F.max("count").alias("peak_per_second")
        )
    )
    usage = (
        _deduplicate_samples(samples, "cpu_percent", "memory_mib")
        .groupBy("task_id", truncate_to_hour("sampled_at").alias("window_start"))
        .agg(_mean_cpu(), F.max("memory_mib").alias("max_memory_mib"))
    )
    over_target = expr(
        f"mean_cpu_percent > {CPU_TARGET_PERCENT} OR peak_per_second > {REQUESTS_PER_SECOND_TARGET}"
    )
    return (
        traffic.join(usage, keys, "full")
        .fillna(0, ["n_requests", "peak_per_second"])
        .withColumn("over_target", coalesce(over_target, lit(False)))
    )


def dashboard_series(
    log: DataFrame, samples: DataFrame, records: DataFrame
) -> DataFrame:
    """Return hourly dashboard metrics as (window_start, metric, metric_value). Hours without data are omitted."""
    traffic = _aggregate_hourly(
        _deduplicate_requests(log, "received_at", "status_code", _latency()),
        "received_at",
        count("*").cast("double").alias("request_count"),
        (count_if(is_error()) / count("*")).alias("error_rate"),
        avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    cpu = _aggregate_hourly(
        _deduplicate_samples(samples, "cpu_percent"), "sampled_at", _mean_cpu()
    )
    means = (
        avg(nutrient).alias(metric) for metric, nutrient in NUTRIENT_METRICS.items()
    )
    return traffic.unionByName(cpu).unionByName(
        _aggregate_hourly(records, "received_at", *means)
    )


def _deduplicate_requests(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and deduplicate them per request. Projecting first keeps the shuffled rows narrow."""
    return log.select("request_id", *columns).distinct().drop("request_id")


def _deduplicate_samples(samples: DataFrame, *columns: str) -> DataFrame:
    return samples.select("task_id", "sampled_at", *columns).distinct()


def _aggregate_hourly(df: DataFrame, timestamp_col: str, *metrics: Column) -> DataFrame:
    wide = df.groupBy(truncate_to_hour(timestamp_col).alias("window_start")).agg(
        *metrics
    )
    return wide.unpivot("window_start", None, "metric", "metric_value").filter(
        "metric_value IS NOT NULL"
    )


def _latency() -> Column:
    return valid_latency().alias("latency_ms")


def _mean_cpu() -> Column:
    return avg(finite_or_null(col("cpu_percent"))).alias("mean_cpu_percent")


def _percentile_columns() -> list[Column]:
    return [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(LATENCY_PERCENTILES)
    ]
