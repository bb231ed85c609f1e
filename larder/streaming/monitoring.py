"""Streaming metrics and alarms for the scoring service."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count_if,
    current_timestamp,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    lit,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from larder.functions.traffic import is_error, valid_latency
from larder.functions.values import finite_or_null
from larder.operators.redelivery import deduplicate_by_request_id
from larder.operators.requests import check_requests, parse_records
from larder.operators.service import CPU_TARGET_PERCENT
from larder.schema import NUTRIENTS
from larder.streaming.job import StreamJob
from larder.streaming.tables import SinkTable, UpsertTable
from larder.workspace import cached


class RequestMetricsStream(StreamJob):
    """Aggregates traffic, errors and latency in five-minute windows, and writes late requests to a separate table.

    Rows are counted regardless of arrival order. If the log is ordered by `logged_at` to within a known delay, set
    `watermark_delay` to bound the deduplication state.
    """

    WINDOW = "5 minutes"
    LATE_AFTER = "10 minutes"

    @property
    def windows(self) -> UpsertTable:
        base_fields = "window_start timestamp_ntz, n_requests bigint, n_late bigint, n_errors bigint"
        schema = f"{base_fields}, mean_latency_ms double, max_latency_ms double"
        return UpsertTable(self.folder / "windows", schema, ["window_start"])

    @property
    def late(self) -> SinkTable:
        base_fields = (
            "request_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz"
        )
        return SinkTable(
            self.folder / "late", f"{base_fields}, status_code int, latency_ms double"
        )

    def start(
        self, log_df: DataFrame, watermark_delay: str | None = None
    ) -> list[StreamingQuery]:
        columns = ["received_at", "logged_at", "status_code", "latency_ms"]
        is_late = expr(f"logged_at > received_at + INTERVAL {self.LATE_AFTER}")
        latency = when(~is_late, valid_latency())
        windowed_df = (
            deduplicate_by_request_id(log_df, columns, watermark_delay)
            .groupBy(window("received_at", self.WINDOW))
            .agg(
                count_if(~is_late).alias("n_requests"),
                count_if(is_late).alias("n_late"),
                count_if(~is_late & is_error()).alias("n_errors"),
                avg(latency).alias("mean_latency_ms"),
                F.max(latency).alias("max_latency_ms"),
            )
            .withColumn("window_start", col("window.start"))
        )
        late_df = deduplicate_by_request_id(
            log_df.filter(is_late), columns, watermark_delay
        )
        return [
            self._each_batch("windows", windowed_df, "update", self.windows.write),
            self._start("late", self.late.writer(late_df)),
        ]


class FeatureDriftStream(StreamJob):
    """Tracks each nutrient's sliding 24-hour mean and its shift from the training mean, in standard deviations."""

    WINDOW = "24 hours"
    SLIDE = "6 hours"

    @property
    def windows(self) -> UpsertTable:
        schema = "window_start timestamp_ntz, feature string, n_values bigint, mean_value double, shift double"
        return UpsertTable(self.folder / "windows", schema, ["window_start", "feature"])

    def start(
        self, df: DataFrame, training_df: DataFrame, watermark_delay: str | None = None
    ) -> list[StreamingQuery]:
        """Include requests however late they arrive. Set `watermark_delay` to evict old request IDs from state."""
        stats = (
            array(finite_or_null(avg(name)), finite_or_null(stddev_samp(name))).alias(
                name
            )
            for name in NUTRIENTS
        )
        baseline = self._fixed(
            "baseline", lambda: training_df.agg(*stats).first().asDict()
        )
        drift_metrics = (
            expr(
                f"struct('{name}' AS feature, count({name}) AS n_values, avg({name}) AS mean_value)"
            ).withField("shift", try_divide(avg(name) - lit(mean), lit(stddev)))
            for name, (mean, stddev) in baseline.items()
        )
        windowed_df = (
            parse_records(df, disorder=watermark_delay)
            .groupBy(window("received_at", self.WINDOW, self.SLIDE))
            .agg(array(*drift_metrics).alias("figures"))
            .select(col("window.start").alias("window_start"), inline("figures"))
            .filter("n_values > 0")
        )
        return [self._each_batch("windows", windowed_df, "update", self.windows.write)]


class CpuAlarmStream(StreamJob):
    """Tracks alarm state changes as each container's CPU usage exceeds the target or recovers.

    A late sample can add or remove changes anywhere in a container's history, so samples stay in the state store.
    Keying by container and minute spreads a busy container over many keys, and a late sample only requires
    re-evaluating its own minute and the first sample of the next one.
    """

    _KEY = ["task_id", "minute"]
    _SAMPLE = "struct<sampled_at timestamp_ntz, cpu_percent double>"

    def changes(self) -> DataFrame:
        """Return one row (task_id, sampled_at, new_state, cpu_percent) per alarm state change."""
        intra_minute_df = self._changes_within.read().select(
            "task_id", explode("changes").alias("sample")
        )
        changes_df = intra_minute_df.unionByName(
            self._openings.read().filter("is_change").select("task_id", "sample")
        )
        new_state = (
            when(_exceeds_cpu_target(col("sample")), "ALARM")
            .otherwise("OK")
            .alias("new_state")
        )
        return changes_df.select(
            "task_id", "sample.sampled_at", new_state, "sample.cpu_percent"
        )

    def start(self, samples_df: DataFrame) -> list[StreamingQuery]:
        windowed_df = (
            samples_df.filter(finite_or_null(col("cpu_percent")).isNotNull())
            .groupBy("task_id", window("sampled_at", "1 minute"))
            .agg(
                sort_array(collect_set(struct("sampled_at", "cpu_percent"))).alias(
                    "samples"
                )
            )
            .select(
                "task_id",
                col("window.start").alias("minute"),
                element_at("samples", 1).alias("sample"),
                F.filter("samples", _is_state_change).alias("changes"),
                _exceeds_cpu_target(element_at("samples", -1)).alias("ends_high"),
            )
        )
        return [self._each_batch("changes", windowed_df, "update", self._store)]

    @property
    def _changes_within(self) -> UpsertTable:
        """State changes after each minute's first sample. These do not depend on other minutes."""
        schema = f"task_id bigint, minute timestamp_ntz, changes array<{self._SAMPLE}>"
        return UpsertTable(self.folder / "changes_within", schema, self._KEY)

    @property
    def _openings(self) -> UpsertTable:
        """Each minute's first sample, flagged as a change if the container's previous minute ended in another state."""
        schema = f"task_id bigint, minute timestamp_ntz, sample {self._SAMPLE}, ends_high boolean, is_change boolean"
        return UpsertTable(self.folder / "openings", schema, self._KEY)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._changes_within.write(batch_df, batch_id)
            new_df = batch_df.drop("changes")
            ids_df = batch_df.select("task_id").distinct()
            # Containers are short-lived, so this range filter lets Parquet statistics skip those from earlier days.
            in_range = col("task_id").between(
                *ids_df.agg(F.min("task_id"), F.max("task_id")).first()
            )
            stored_df = (
                self._openings.read(before_batch=batch_id)
                .filter(in_range)
                .join(ids_df, "task_id", "left_semi")
            )
            merged_df = new_df.unionByName(
                stored_df.join(new_df, self._KEY, "left_anti"), allowMissingColumns=True
            )
            was_in_alarm = lag("ends_high", default=False).over(
                Window.partitionBy("task_id").orderBy("minute")
            )
            flags_df = merged_df.withColumn(
                "verdict", was_in_alarm != _exceeds_cpu_target(col("sample"))
            )
            updates_df = flags_df.filter(
                "verdict IS DISTINCT FROM is_change"
            ).withColumn("is_change", col("verdict"))
            self._openings.write(updates_df, batch_id)


class LatencyBySizeStream(StreamJob):
    """Joins captured requests to their log rows, regardless of arrival order or delay.

    Both streams are unioned and aggregated by request ID. This joins and deduplicates them in one small state entry,
    whereas two deduplications and a stream-stream outer join would need several entries and a watermark. The entry
    records the batch in which each side first arrived, so each batch adds only its increments to the stored totals.
    """

    _KEY = ["endpoint", "n_records"]
    _COUNTS = ["n_requests", "n_logged", "n_errors", "n_measured"]

    def figures(self) -> DataFrame:
        """Return request counts, error counts and mean latency by endpoint and number of records sent."""
        totals_df = self._totals.read().withColumn(
            "mean_latency_ms", try_divide("latency_ms", "n_measured")
        )
        return totals_df.drop("n_measured", "latency_ms")

    def start(self, df: DataFrame, log_df: DataFrame) -> list[StreamingQuery]:
        batch_time = current_timestamp()
        captured_df = check_requests(df).selectExpr(
            "request_id", "endpoint", "coalesce(n_records, 0) AS n_records"
        )
        logged_df = log_df.select(
            "request_id",
            is_error().alias("is_error"),
            valid_latency().alias("latency_ms"),
        )
        union_df = captured_df.withColumn("captured_in", batch_time).unionByName(
            logged_df.withColumn("logged_in", batch_time), allowMissingColumns=True
        )
        matched_df = union_df.groupBy("request_id").agg(
            *(F.min(name).alias(name) for name in union_df.columns[1:])
        )
        is_new_match = col("logged_in").isNotNull() & (
            greatest("captured_in", "logged_in") == batch_time
        )
        increments_df = matched_df.filter("n_records IS NOT NULL").withColumns(
            {
                "n_requests": (col("captured_in") == batch_time).cast("bigint"),
                "n_logged": is_new_match.cast("bigint"),
                "n_errors": (is_new_match & col("is_error")).cast("bigint"),
                "n_measured": (is_new_match & col("latency_ms").isNotNull()).cast(
                    "bigint"
                ),
                "latency_ms": when(is_new_match, col("latency_ms")),
            }
        )
        return [self._each_batch("totals", increments_df, "update", self._add)]

    @property
    def _totals(self) -> UpsertTable:
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"endpoint string, n_records int, {count_fields}, latency_ms double"
        return UpsertTable(self.folder / "totals", schema, self._KEY)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self._totals.read(before_batch=batch_id)
        sums = (F.sum(name).alias(name) for name in (*self._COUNTS, "latency_ms"))
        self._totals.write(
            batch_df.select(stored_df.columns)
            .union(stored_df)
            .groupBy(self._KEY)
            .agg(*sums),
            batch_id,
        )


def _exceeds_cpu_target(sample: Column) -> Column:
    return sample["cpu_percent"] > CPU_TARGET_PERCENT


def _is_state_change(sample: Column, place: Column) -> Column:
    """Return whether the alarm state at index `place` of `samples` differs from the previous one; null at index 0."""
    return _exceeds_cpu_target(sample) != _exceeds_cpu_target(get("samples", place - 1))
