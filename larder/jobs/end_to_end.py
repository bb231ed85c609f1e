"""Resumable training pipeline from raw files to a saved model and its feature importance report."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from larder.jobs.datasets import build_dataset, preprocess_dataset
from larder.jobs.training import importance_report, train_and_evaluate
from larder.models.scoring import Predictor
from larder.operators.evaluation import accuracy
from larder.operators.sampling import DEFAULT_SEED, DEFAULT_TEST_SIZE
from larder.schema import GRADE_CODES, LABEL, NUTRIENTS
from larder.sources.filesystem import Location
from larder.sources.parquet import ObjectStore
from larder.sources.tables import create_local_df
from larder.training.params import BoostingParams

STAGES = ("dataset", "preprocessed", "model", "importance")

_STAGE_MARKER_FILE = "_stage.json"
_StageMetrics = list[tuple[str, int, float | None]]


@dataclass(frozen=True)
class TrainingPipeline:
    """Pipeline in which each stage reads the previous stage's output and writes to `<work_dir>/<stage>`.

    A stage is complete once its directory contains a marker file. The marker is written last and is removed when the
    directory is overwritten, so partial output is never treated as complete. It also stores a fingerprint of the
    configuration, so changing any setting reruns the pipeline from the start.
    """

    raw_path: str
    work_dir: str
    sample_fraction: float | None = None
    test_size: float = DEFAULT_TEST_SIZE
    seed: int = DEFAULT_SEED
    ids: Sequence[str] = ()
    nutrients: Sequence[str] = NUTRIENTS
    params: BoostingParams = BoostingParams()
    store: ObjectStore = ObjectStore()

    def path(self, stage: str) -> str:
        return f"{self.work_dir}/{stage}"

    def run(self, spark: SparkSession, stop_after: str = STAGES[-1]) -> list[str]:
        """Run from the first incomplete stage through `stop_after` and return the names of the executed stages."""
        requested_stages = STAGES[: STAGES.index(stop_after) + 1]
        executed_stages = []
        for stage in requested_stages:
            if not self.is_finished(spark, stage):
                self.run_stage(spark, stage)
                executed_stages.append(stage)
        return executed_stages

    def run_stage(self, spark: SparkSession, stage: str) -> None:
        """Run one stage from its stored inputs, even if it has already completed."""
        handlers = dict(
            zip(
                STAGES,
                (self._build_dataset, self._preprocess, self._train, self._explain),
            )
        )
        metrics = handlers[stage](spark)
        marker_data = {
            "inputs": self._inputs(spark, stage),
            "figures": metrics,
            "run": uuid.uuid4().hex,
        }
        self._receipt(spark, stage).create_json(marker_data)

    def is_finished(self, spark: SparkSession, stage: str) -> bool:
        marker = self._receipt(spark, stage)
        return marker.exists() and marker.read_json()["inputs"] == self._inputs(
            spark, stage
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return (item, n_rows, score) for each completed stage. The model stage has one row per train/test split."""
        markers = [
            self._receipt(spark, stage)
            for stage in STAGES
            if self.is_finished(spark, stage)
        ]
        metrics = [row for marker in markers for row in marker.read_json()["figures"]]
        return create_local_df(
            spark, metrics, "item string, n_rows bigint, score double"
        )

    def _receipt(self, spark: SparkSession, stage: str) -> Location:
        return Location(
            spark,
            *self.store.resolve(spark, f"{self.path(stage)}/{_STAGE_MARKER_FILE}"),
        )

    def _inputs(self, spark: SparkSession, stage: str) -> str:
        """Hash the configuration and the upstream stage's marker to detect stale output."""
        upstream_marker = self._receipt(spark, STAGES[STAGES.index(stage) - 1])
        upstream_bytes = (
            upstream_marker.read_bytes()
            if stage != STAGES[0] and upstream_marker.exists()
            else b""
        )
        return hashlib.sha256(repr(self).encode() + upstream_bytes).hexdigest()

    def _build_dataset(self, spark: SparkSession) -> _StageMetrics:
        result = build_dataset(
            spark,
            self.raw_path,
            self.path("dataset"),
            self.sample_fraction,
            self.seed,
            self.store,
        )
        return [("dataset", result.counts["kept"], None)]

    def _preprocess(self, spark: SparkSession) -> _StageMetrics:
        paths = self.path("dataset"), self.path("preprocessed")
        result = preprocess_dataset(
            spark, *paths, self.ids, self.nutrients, store=self.store
        )
        return [("preprocessed", result.table.count(), None)]

    def _train(self, spark: SparkSession) -> _StageMetrics:
        result = train_and_evaluate(
            spark,
            self.path("preprocessed"),
            self.path("model"),
            store=self.store,
            ids=self.ids,
            classes=GRADE_CODES,
            params=replace(self.params, seed=self.seed),
            test_size=self.test_size,
        )
        scored_df = Predictor(spark, result.model).transform(result.rows)
        metrics = {
            row.subset: (row.n_rows, row.accuracy)
            for row in accuracy(scored_df, LABEL, ["subset"]).collect()
        }
        return [
            (subset, *metrics.get(subset, (0, None))) for subset in ("train", "test")
        ]

    def _explain(self, spark: SparkSession) -> _StageMetrics:
        importance_df = importance_report(
            spark, self.path("model"), self.path("importance"), store=self.store
        )
        return [
            ("importance", *importance_df.agg(count("*"), F.sum("importance")).first())
        ]
