"""Queries that monitor the grading service and its input data."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs import monitoring
from larder.operators import alarms, drift, service
from larder.operators.cleaning import Preprocessor
from larder.operators.requests import check_requests, deduplicate_requests
from larder.plans.inputs import (
    read_captured_records,
    read_captured_requests,
    load_current_predictor,
    output_path,
    load_preprocessed_foods,
    read_raw_foods,
)
from larder.schema import LABEL
from larder.sources.tables import read_table


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each nutrient's daily mean in requests with the first-week baseline."""
    return drift.mean_drift(read_captured_records(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nutrient's daily population stability index against the first-week baseline."""
    return drift.distribution_drift(read_captured_records(spark, data_dir))


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily distribution of predicted grades with the training label distribution."""
    scored = load_current_predictor(spark, data_dir).transform(
        read_captured_records(spark, data_dir)
    )
    return drift.prediction_drift(
        scored, load_preprocessed_foods(spark, data_dir), LABEL
    )


def served_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's rates of invalid input and of outliers relative to the training data."""
    validated = check_requests(
        deduplicate_requests(read_captured_requests(spark, data_dir), ["client_id"])
    )
    return drift.client_data_quality(
        validated, Preprocessor.fit(read_raw_foods(spark, data_dir)).fences
    )


def request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts, errors and latency per route in five-minute windows."""
    return service.request_metrics(read_table(spark, data_dir, "access_log"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per day and route."""
    return service.latency_percentiles(read_table(spark, data_dir, "access_log"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency per hour, per day and overall."""
    return service.estimated_latency_percentiles(
        read_table(spark, data_dir, "access_log")
    )


def task_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each container's hourly load with the scale-out targets."""
    return service.task_load(*_read_service_logs(spark, data_dir))


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the hourly time series of traffic, errors, latency, CPU, sugar and sodium."""
    requests = read_captured_requests(spark, data_dir)
    return monitoring.update_dashboard(
        *_read_service_logs(spark, data_dir), requests, output_path(spark, "dashboard")
    )


def threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour in which a dashboard metric breaches an alarm rule's threshold."""
    breaches = alarms.threshold_breaches(
        _build_dashboard_series(spark, data_dir),
        read_table(spark, data_dir, "alarm_rules"),
    )
    return breaches.select(
        "rule_id", "window_start", "metric", "metric_value", "threshold"
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive hourly breaches that last long enough to trigger a notification."""
    rules = read_table(spark, data_dir, "alarm_rules")
    return monitoring.notify_alarms(
        _build_dashboard_series(spark, data_dir),
        rules,
        output_path(spark, "notifications"),
    )


def _read_service_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "access_log"), read_table(
        spark, data_dir, "task_metrics"
    )


def _build_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return service.dashboard_series(
        *_read_service_logs(spark, data_dir), read_captured_records(spark, data_dir)
    )
