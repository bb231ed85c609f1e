"""Alarm rules over hourly metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    make_dt_interval,
    row_number,
    when,
)


def threshold_breaches(metrics_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each (window_start, metric, metric_value) row to every rule whose threshold it strictly breaches."""
    return metrics_df.join(rules_df, "metric").filter(
        "NOT isnan(metric_value) AND if(direction = 'above', metric_value > threshold, metric_value < threshold)"
    )


def alarm_episodes(breaches_df: DataFrame) -> DataFrame:
    """Return one row per maximal run of consecutive breaching hours that lasts at least the rule's `min_hours`.

    Uses the gaps-and-islands pattern: the hour minus its row number is constant within a run. Each rule has at most
    one row per hour, so window partition size is bounded by the time range regardless of traffic volume.
    """
    run_key = col("window_start") - _hours(
        row_number().over(Window.partitionBy("rule_id").orderBy("window_start"))
    )
    worst_value = when(col("direction") == "above", F.max("metric_value")).otherwise(
        F.min("metric_value")
    )
    return (
        breaches_df.withColumn("run", run_key)
        .groupBy("rule_id", "direction", "min_hours", "run")
        .agg(
            F.min("window_start").alias("started_at"),
            (F.max("window_start") + _hours(lit(1))).alias("ended_at"),
            count("*").cast("int").alias("n_hours"),
            worst_value.alias("worst_value"),
        )
        .filter("n_hours >= min_hours")
        .withColumn("raised_at", col("started_at") + _hours(col("min_hours")))
        .select(
            "rule_id", "started_at", "raised_at", "ended_at", "n_hours", "worst_value"
        )
    )


def filter_unnotified_episodes(
    episodes_df: DataFrame, notified_df: DataFrame
) -> DataFrame:
    """Return episodes that do not overlap an already notified episode of the same rule.

    Matching on overlap prevents duplicate notifications when late-arriving data extends an episode.
    """
    new_df = episodes_df.alias("new")
    old_df = notified_df.alias("old")
    overlap_condition = "new.rule_id = old.rule_id AND new.started_at < old.ended_at AND old.started_at < new.ended_at"
    return new_df.join(old_df, expr(overlap_condition), "left_anti")


def _hours(n_hours: Column) -> Column:
    return make_dt_interval(hours=n_hours)
