"""Jobs that update the dashboard table and record alarm notifications."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from larder.functions.values import any_of
from larder.operators.alarms import (
    alarm_episodes,
    threshold_breaches,
    filter_unnotified_episodes,
)
from larder.operators.requests import parse_records
from larder.operators.service import dashboard_series
from larder.sources.filesystem import Location
from larder.sources.parquet import escape_glob
from larder.sources.sinks import replace_partitions
from larder.workspace import materialize


def update_dashboard(
    access_log: DataFrame,
    samples: DataFrame,
    requests: DataFrame,
    output_path: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Recompute the hourly series for `days` (all input days by default) and return the full dashboard table.

    Partitions for other days are unchanged, and the date filter is pushed down to the scans.
    """
    if days is not None:
        access_log = _filter_by_days(access_log, "received_at", days)
        requests = _filter_by_days(requests, "received_at", days)
        samples = _filter_by_days(samples, "sampled_at", days)
    series = dashboard_series(access_log, samples, parse_records(requests))
    replace_partitions(
        series.withColumn("day", to_date("window_start")), output_path, ["day"]
    )
    return (
        access_log.sparkSession.read.schema(series.schema)
        .parquet(escape_glob(output_path))
        .select(*series.columns)
    )


def notify_alarms(
    series: DataFrame, rules: DataFrame, notifications_path: str
) -> DataFrame:
    """Append a notification for each alarm episode that does not already have one, and return all episodes."""
    spark = series.sparkSession
    episodes_df = unnotified_df = materialize(
        alarm_episodes(threshold_breaches(series, rules)), "episodes"
    )
    if Location(spark, notifications_path).exists():
        unnotified_df = filter_unnotified_episodes(
            episodes_df,
            spark.read.schema(episodes_df.schema).parquet(
                escape_glob(notifications_path)
            ),
        )
    unnotified_df.write.mode("append").parquet(notifications_path)
    return episodes_df


def _filter_by_days(df: DataFrame, time_column: str, days: Sequence[date]) -> DataFrame:
    predicates = (
        f"{time_column} >= TIMESTAMP_NTZ '{day}' AND {time_column} < TIMESTAMP_NTZ '{day + timedelta(1)}'"
        for day in days
    )
    return df.filter(any_of(map(expr, predicates)))
