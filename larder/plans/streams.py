"""Queries that replay a stored table through a streaming job, with restarts, and return the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from larder.plans.inputs import (
    read_captured_requests,
    load_current_predictor,
    output_path,
    load_preprocessed_foods,
    read_raw_foods,
    raw_foods_path,
    create_registry_with_current_model,
)
from larder.schema import FILE_KEY, LABEL, NUTRIENTS
from larder.sources.tables import read_table, repartition_small_input, table_path
from larder.streaming.ingest import MergeStream, PreprocessStream
from larder.streaming.monitoring import (
    CpuAlarmStream,
    FeatureDriftStream,
    LatencyBySizeStream,
    RequestMetricsStream,
)
from larder.streaming.replay import RawFileFeed, RowFeed, replay
from larder.streaming.retraining import RetrainingStream
from larder.streaming.serving import AccuracyStream, GradeCatalog, ReplyStream


def merge_partitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw files through the merge job and return the merged table."""
    file_feed = RawFileFeed(
        read_raw_foods(spark, data_dir).select(
            *FILE_KEY, "delivered_at", "product_id", *NUTRIENTS
        )
    )
    job = MergeStream(spark, output_path(spark, "merge"))
    replay([file_feed], lambda: job.start(file_feed.root))
    return job.merged.read()


def preprocess_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the redelivered foods for training, using outlier bounds fitted on the raw foods."""
    resent_df = read_table(spark, data_dir, "resent_foods")
    food_feed = RowFeed(
        resent_df.select(*PreprocessStream.KEEP, *NUTRIENTS, LABEL, "delivered_at"),
        "delivered_at",
    )
    job = PreprocessStream(spark, output_path(spark, "preprocess"))
    reference_df = read_raw_foods(spark, data_dir)
    replay([food_feed], lambda: job.start(food_feed.stream, reference_df))
    return job.prepared.read()


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response for each single-food request."""
    request_feed = _request_feed(spark, data_dir)
    predictor = load_current_predictor(spark, data_dir)
    job = ReplyStream(spark, output_path(spark, "replies"))
    replay([request_feed], lambda: job.start(request_feed.stream, predictor))
    return job.replies()


def grade_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest predicted grade and return the resulting catalog."""
    food_feed = _food_feed(spark, data_dir, "product_id", "modified_at")
    predictor = load_current_predictor(spark, data_dir)
    job = GradeCatalog(spark, output_path(spark, "catalog"))
    replay([food_feed], lambda: job.start(food_feed.stream, predictor))
    return job.catalog.read()


def accuracy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's daily and cumulative accuracy on the incoming foods."""
    food_feed = _food_feed(spark, data_dir, LABEL)
    predictor = load_current_predictor(spark, data_dir)
    job = AccuracyStream(spark, output_path(spark, "accuracy"))
    replay([food_feed], lambda: job.start(food_feed.stream, predictor))
    return job.figures.read()


def request_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic metrics over five-minute windows, counting late requests separately."""
    log_feed = _log_feed(spark, data_dir)
    job = RequestMetricsStream(spark, output_path(spark, "metrics"))
    replay([log_feed], lambda: job.start(log_feed.stream))
    return job.windows.read()


def feature_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each nutrient's mean between training data and requests, over sliding one-day windows."""
    request_feed = _request_feed(spark, data_dir)
    training_df = load_preprocessed_foods(spark, data_dir)
    job = FeatureDriftStream(spark, output_path(spark, "drift"))
    replay([request_feed], lambda: job.start(request_feed.stream, training_df))
    return job.windows.read()


def cpu_alarm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm state changes where a container's CPU usage exceeded the target or recovered."""
    metrics_feed = RowFeed(read_table(spark, data_dir, "task_metrics"), "logged_at")
    job = CpuAlarmStream(spark, output_path(spark, "cpu"))
    replay([metrics_feed], lambda: job.start(metrics_feed.stream))
    return job.changes()


def latency_by_batch_size_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors and latency by the number of records per request."""
    requests_df = repartition_small_input(
        read_captured_requests(spark, data_dir),
        table_path(data_dir, "predict_requests"),
    )
    request_feed = RowFeed(requests_df, "logged_at")
    log_feed = _log_feed(spark, data_dir)
    job = LatencyBySizeStream(spark, output_path(spark, "latency"))
    replay(
        [request_feed, log_feed],
        lambda: job.start(request_feed.stream, log_feed.stream),
    )
    return job.figures()


def retrain_on_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's predicted grade and the model version that scored it. Version 1 is the initial model."""
    request_feed = _request_feed(spark, data_dir)
    rules_df = read_table(spark, data_dir, "alarm_rules")
    registry = create_registry_with_current_model(spark, data_dir)
    output_dir = output_path(spark, "retraining")
    foods_path = raw_foods_path(data_dir)
    job = RetrainingStream(spark, output_dir, registry, foods_path, rules_df)
    replay([request_feed], lambda: job.start(request_feed.stream))
    return job.graded.read()


def _food_feed(spark: SparkSession, data_dir: str, *columns: str) -> RowFeed:
    return RowFeed(
        read_raw_foods(spark, data_dir, spread=True).select(
            *columns, *NUTRIENTS, "delivered_at"
        ),
        "delivered_at",
    )


def _request_feed(spark: SparkSession, data_dir: str) -> RowFeed:
    return RowFeed(read_captured_requests(spark, data_dir), "logged_at")


def _log_feed(spark: SparkSession, data_dir: str) -> RowFeed:
    log_df = read_table(spark, data_dir, "access_log")
    return RowFeed(
        log_df.select(
            "request_id", "received_at", "logged_at", "status_code", "latency_ms"
        ),
        "logged_at",
    )
