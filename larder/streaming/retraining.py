"""Score a request stream and retrain the model when feature drift is detected."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from larder.functions.traffic import truncate_to_hour
from larder.jobs.training import retrain_and_promote
from larder.models.scoring import Predictor
from larder.models.store import ModelRegistry
from larder.operators.alarms import (
    alarm_episodes,
    threshold_breaches,
    filter_unnotified_episodes,
)
from larder.operators.cleaning import preprocess
from larder.operators.requests import parse_records
from larder.operators.service import NUTRIENT_METRICS
from larder.sources.parquet import load_table
from larder.sources.tables import create_local_df
from larder.streaming.job import StreamJob
from larder.streaming.tables import AppendTable, UpsertTable
from larder.training.params import BoostingParams
from larder.workspace import cached, materialize, scratch_scope

_OUTCOME_SCHEMA = "data_until timestamp_ntz, n_foods bigint, outcome string"


class RetrainingStream(StreamJob):
    """Scores every record, and retrains between micro-batches when a nutrient metric rule raises a new alarm.

    A challenger is fitted on the labelled foods delivered up to the stream's current event time. It serves from the
    next batch only if it outperforms the serving model on held-out data. Each promotion records its batch ID, so a
    batch retried after a restart is scored by the same model as before and does not promote twice.

    All new alarms in a batch would use the same training data, so they share one challenger.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        registry: ModelRegistry,
        foods_path: str,
        rules_df: DataFrame,
        params: BoostingParams = BoostingParams(),
        interval: str | None = None,
    ):
        super().__init__(spark, job_dir, interval)
        self._registry = registry
        self._foods_path = foods_path
        self._rules = rules_df
        self._params = params
        self._loaded: dict[int, Predictor] = {}

    @property
    def graded(self) -> AppendTable:
        schema = "request_id bigint, record_no int, received_at timestamp_ntz, model_version int, prediction int"
        return AppendTable(self.folder / "graded", schema)

    @property
    def retrainings(self) -> AppendTable:
        """Retraining outcome per alarm: 'promoted', 'rejected', or 'skipped' (too few rows for a train/test split)."""
        return AppendTable(
            self.folder / "retrainings", f"alarm_at timestamp_ntz, {_OUTCOME_SCHEMA}"
        )

    @property
    def alarms(self) -> UpsertTable:
        """Alarm episodes as first detected. Each shares the retraining run of the alarm raised at `covered_by`."""
        ts_fields = ", ".join(
            f"{name} timestamp_ntz"
            for name in ("started_at", "raised_at", "ended_at", "covered_by")
        )
        rule_id_type = self._rules.schema["rule_id"].dataType.simpleString()
        return UpsertTable(
            self.folder / "alarms",
            f"rule_id {rule_id_type}, {ts_fields}",
            ["rule_id", "started_at"],
        )

    def start(
        self, df: DataFrame, watermark_delay: str | None = None
    ) -> list[StreamingQuery]:
        return [
            self._each_batch(
                "graded",
                parse_records(df, disorder=watermark_delay),
                "append",
                self._handle,
            )
        ]

    @property
    def _hours(self) -> UpsertTable:
        schema = (
            "window_start timestamp_ntz, metric string, n_values bigint, total double"
        )
        return UpsertTable(self.folder / "hours", schema, ["window_start", "metric"])

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        promotions = self._registry.promotions()
        prior_promotions = [
            entry
            for entry in promotions
            if entry.get("batch") != [self.folder.path, batch_id]
        ]
        if not prior_promotions:
            raise LookupError("no version is in service")
        version = prior_promotions[-1]["version"]
        with cached(batch_df), scratch_scope():
            scored_df = self._predictor(version).transform(batch_df)
            self.graded.write(
                scored_df.withColumn("model_version", lit(version)), batch_id
            )
            self._add_to_hours(batch_df, batch_id)
            self._answer_alarms(batch_id, len(prior_promotions) < len(promotions))

    def _predictor(self, version: int) -> Predictor:
        if version not in self._loaded:
            self._loaded = {
                version: Predictor(self.spark, self._registry.load(version))
            }
        return self._loaded[version]

    def _add_to_hours(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["window_start", "metric"]
        metric_cols = (
            col(nutrient).alias(metric) for metric, nutrient in NUTRIENT_METRICS.items()
        )
        hourly_df = batch_df.select(
            truncate_to_hour("received_at").alias("window_start"), *metric_cols
        )
        unpivoted_df = hourly_df.unpivot("window_start", None, "metric", "total")
        new_df = unpivoted_df.filter("total IS NOT NULL").withColumns(
            {"n_values": lit(1), "is_new": lit(True)}
        )
        totals_df = (
            new_df.unionByName(
                self._hours.read(before_batch=batch_id), allowMissingColumns=True
            )
            .groupBy(*key_cols)
            .agg(
                F.sum("n_values").alias("n_values"),
                F.sum("total").alias("total"),
                F.max("is_new").alias("is_new"),
            )
        )
        self._hours.write(totals_df.filter("is_new"), batch_id)

    def _answer_alarms(self, batch_id: int, is_promoted: bool) -> None:
        """Retrain for new episodes and record them. The latest hour sets the cutoff but is excluded as incomplete."""
        hourly_df = self._hours.read(before_batch=batch_id + 1)
        cutoff = hourly_df.agg(F.max("window_start")).first()[0]
        complete_hours_df = hourly_df.filter(
            f"window_start < TIMESTAMP_NTZ '{cutoff or datetime.min}'"
        )
        metrics_df = complete_hours_df.withColumn(
            "metric_value", expr("total / n_values")
        )
        episodes_df = alarm_episodes(threshold_breaches(metrics_df, self._rules))
        new_df = materialize(
            filter_unnotified_episodes(
                episodes_df, self.alarms.read(before_batch=batch_id)
            ),
            "alarms",
        )
        latest_alarm_at = new_df.agg(F.max("raised_at")).first()[0]
        outcomes = (
            [self._retrain(latest_alarm_at, cutoff, batch_id, is_promoted)]
            if latest_alarm_at
            else []
        )
        outcome_df = create_local_df(
            self.spark, outcomes, f"covered_by timestamp_ntz, {_OUTCOME_SCHEMA}"
        )
        handled_df = new_df.join(
            broadcast(outcome_df), col("raised_at") <= col("covered_by")
        )
        self.retrainings.write(
            handled_df.withColumnRenamed("raised_at", "alarm_at"), batch_id
        )
        self.alarms.write(handled_df, batch_id)

    def _retrain(
        self, alarm_at: datetime, cutoff: datetime, batch_id: int, is_promoted: bool
    ) -> tuple:
        foods_df = load_table(self.spark, self._foods_path).filter(
            f"delivered_at <= TIMESTAMP_NTZ '{cutoff}'"
        )
        training_df = materialize(preprocess(foods_df), "retraining")
        n_foods = training_df.count()
        if n_foods < 2:
            return alarm_at, cutoff, n_foods, "skipped"
        if not is_promoted:
            metadata = {
                "batch": [self.folder.path, batch_id],
                "alarm_at": alarm_at.isoformat(),
            }
            comparison_df = retrain_and_promote(
                training_df, self._registry, params=self._params, **metadata
            )
            is_promoted = (
                comparison_df.filter("is_serving").first().model_role == "challenger"
            )
        return alarm_at, cutoff, n_foods, "promoted" if is_promoted else "rejected"
