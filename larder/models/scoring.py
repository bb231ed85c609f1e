"""Batch and streaming model inference.

Each model is broadcast once. Only its feature columns are passed to an Arrow UDF, and no shuffle is required.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit

from larder.functions.nutrition import RATIO_INPUTS, fat_carb_ratio
from larder.functions.values import column, quoted
from larder.models.ensemble import MAX_MODEL_NODES, TreeEnsemble
from larder.models.routing import softmax
from larder.schema import RATIO, require_columns
from larder.session import ship_library


def feature_columns(df: DataFrame, feature_names: Sequence[str]) -> list[Column]:
    """Return the named feature columns cast to double, in the given order.

    The fat/carb ratio is derived if `df` lacks it; any other missing feature raises `MissingColumnsError`.
    """
    derived = {RATIO} & set(feature_names) - set(df.columns)
    require_columns(
        df,
        [name for name in feature_names if name not in derived]
        + list(RATIO_INPUTS if derived else ()),
    )
    return [
        fat_carb_ratio() if name in derived else expr(f"double({quoted(name)})")
        for name in feature_names
    ]


def align_features(
    df: DataFrame, feature_names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns followed by the model's features, in the order the model expects."""
    features = (
        col.alias(name)
        for name, col in zip(feature_names, feature_columns(df, feature_names))
    )
    return df.select(*map(column, keep), *features)


class Predictor:
    """Scores batch or streaming DataFrames with a broadcast model. Inputs must contain the model's features."""

    def __init__(self, spark: SparkSession, model: TreeEnsemble):
        ship_library(spark)
        self.model = model
        self._scorer = spark.sparkContext.broadcast(model.scorer)

    def prediction(self, df: DataFrame) -> Column:
        """Return a column with the highest-scoring class. Ties resolve to the lowest class."""
        scorer = self._scorer

        @arrow_udf("int")
        def predict(*features: pa.Array) -> pa.Array:
            return pa.array(scorer.value.predictions(_doubles(features)))

        return predict(*feature_columns(df, self.model.feature_names))

    def predictions_within(self, records: Column) -> Column:
        """Map an array of structs, each holding the model's features as doubles, to an array of predicted classes."""
        scorer = self._scorer
        feature_names = self.model.feature_names

        @arrow_udf("array<int>")
        def predict(list_array: pa.Array) -> pa.Array:
            structs = list_array.flatten()
            predictions = scorer.value.predictions(
                _doubles([structs.field(name) for name in feature_names])
            )
            offsets = np.append(
                0, list_array.value_lengths().fill_null(0).to_numpy().cumsum()
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, predictions, mask=list_array.is_null()
            )

        return predict(records)

    def likelihoods(self, df: DataFrame) -> Column:
        """Return a struct column of `prediction` and `probabilities`, an array in the model's class order."""
        scorer = self._scorer

        @arrow_udf("prediction int, probabilities array<double>")
        def predict_proba(*features: pa.Array) -> pa.Array:
            scores = scorer.value.scores(_doubles(features))
            offsets = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
            probabilities = pa.ListArray.from_arrays(
                offsets, softmax(scores, axis=1).ravel()
            )
            prediction = scorer.value.classes[scores.argmax(axis=1)]
            return pa.StructArray.from_arrays(
                [prediction, probabilities], ["prediction", "probabilities"]
            )

        return predict_proba(*feature_columns(df, self.model.feature_names))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        return df.withColumn("prediction", self.prediction(df))

    def quality_by_round(self, df: DataFrame, label_col: str) -> DataFrame:
        """Return (boost_round, n_rows, n_correct, accuracy, log_loss) as of each boosting round, in a single scan."""
        scorer = self._scorer

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            metrics = _MetricsAccumulator(np.arange(scorer.value.n_rounds))
            for batch in batches:
                labels, *features = _doubles(batch.columns)
                for rows, scores in scorer.value.staged_scores(features):
                    metrics.add(slice(None), scores, labels[rows], scorer.value.classes)
            yield metrics.to_arrow()

        input_df = df.select(
            column(label_col), *feature_columns(df, self.model.feature_names)
        )
        return _MetricsAccumulator.merge(
            input_df.mapInArrow(evaluate_partition, _MetricsAccumulator.SCHEMA),
            F.col("key").cast("int").alias("boost_round"),
        )


class PredictorSet:
    """Broadcast models keyed by integer ID. Each model selects its own features by name."""

    def __init__(self, spark: SparkSession, models: Mapping[int, TreeEnsemble]):
        if sum(model.nodes.num_rows for model in models.values()) > MAX_MODEL_NODES:
            raise ValueError(
                f"models of more than {MAX_MODEL_NODES} nodes in all cannot be broadcast together"
            )
        ship_library(spark)
        self._names = list(
            dict.fromkeys(
                name for model in models.values() for name in model.feature_names
            )
        )
        self._scorers = spark.sparkContext.broadcast(
            {
                key: (model.scorer, list(map(self._names.index, model.feature_names)))
                for key, model in models.items()
            }
        )

    def prediction(self, df: DataFrame, model_id: Column) -> Column:
        """Return each row's predicted class from the model given by `model_id`, or null if no model matches."""
        scorers = self._scorers

        @arrow_udf("int")
        def predict(*columns: pa.Array) -> pa.Array:
            ids, features = columns[0], _doubles(columns[1:])
            prediction = np.zeros(len(ids), np.int32)
            null_mask = np.ones(len(ids), bool)
            has_id = ids.is_valid().to_numpy(zero_copy_only=False)
            id_values = ids.fill_null(0).to_numpy()
            for key, (scorer, feature_indices) in scorers.value.items():
                rows = np.flatnonzero(has_id & (id_values == key))
                if len(rows):
                    prediction[rows] = scorer.predictions(
                        [features[i][rows] for i in feature_indices]
                    )
                    null_mask[rows] = False
            return pa.array(prediction, mask=null_mask)

        return predict(model_id.cast("bigint"), *feature_columns(df, self._names))

    def quality(
        self,
        df: DataFrame,
        label_col: str,
        row_filters: Mapping[int, Column] | None = None,
    ) -> DataFrame:
        """Return (model_id, n_rows, n_correct, accuracy, log_loss) per model, in a single scan.

        Each model is evaluated on all rows unless it has a predicate in `row_filters`. Models with no rows are omitted.
        """
        scorers = self._scorers
        n_features = len(self._names)
        filtered_model_ids = list(row_filters or {})

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            metrics = _MetricsAccumulator(np.array(list(scorers.value), np.int64))
            for batch in batches:
                labels, *columns = _doubles(batch.columns)
                row_masks = dict(zip(filtered_model_ids, columns[n_features:]))
                for model_idx, (key, (scorer, feature_indices)) in enumerate(
                    scorers.value.items()
                ):
                    rows = row_masks.get(key, slice(None))
                    scores = scorer.scores([columns[i][rows] for i in feature_indices])
                    metrics.add(
                        [model_idx], scores[:, :, None], labels[rows], scorer.classes
                    )
            yield metrics.to_arrow()

        conditions = (
            coalesce(row_filters[key], lit(False)) for key in filtered_model_ids
        )
        inputs = [column(label_col), *feature_columns(df, self._names), *conditions]
        inputs = df.select(*(col.alias(f"_{i}") for i, col in enumerate(inputs)))
        return _MetricsAccumulator.merge(
            inputs.mapInArrow(evaluate_partition, _MetricsAccumulator.SCHEMA),
            F.col("key").alias("model_id"),
        )

    def release(self) -> None:
        """Destroy the broadcast variable. Columns and DataFrames built from this set can no longer be evaluated."""
        self._scorers.destroy()


class _MetricsAccumulator:
    """Accumulates row counts, correct prediction counts and total log loss per key within one partition."""

    SCHEMA = "key bigint, n_rows bigint, n_correct bigint, loss double"

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._n_rows, self._n_correct = np.zeros((2, len(keys)), np.int64)
        self._loss = np.zeros(len(keys))

    def add(
        self,
        key_indices: slice | list[int],
        scores: np.ndarray,
        labels: np.ndarray,
        classes: np.ndarray,
    ) -> None:
        """Update the metrics from `scores` (rows x classes x keys). Labels not in `classes` have infinite loss."""
        matches = labels[:, None] == classes
        label_indices = matches.argmax(axis=1)
        is_known_label = matches.any(axis=1, keepdims=True)
        scores = scores - scores.max(axis=1, keepdims=True)
        loss = (
            np.log(np.exp(scores).sum(axis=1))
            - scores[np.arange(len(scores)), label_indices]
        )
        self._n_rows[key_indices] += len(scores)
        self._n_correct[key_indices] += (
            is_known_label & (scores.argmax(axis=1) == label_indices[:, None])
        ).sum(axis=0)
        self._loss[key_indices] += np.where(is_known_label, loss, np.inf).sum(axis=0)

    def to_arrow(self) -> pa.RecordBatch:
        columns = {
            "key": self._keys,
            "n_rows": self._n_rows,
            "n_correct": self._n_correct,
            "loss": self._loss,
        }
        return pa.record_batch(columns)

    @staticmethod
    def merge(partial_metrics_df: DataFrame, key: Column) -> DataFrame:
        return (
            partial_metrics_df.filter("n_rows > 0")
            .groupBy(key)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_correct").alias("n_correct"),
                (F.sum("n_correct") / F.sum("n_rows")).alias("accuracy"),
                (F.sum("loss") / F.sum("n_rows")).alias("log_loss"),
            )
        )


def _doubles(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays. Null doubles become NaN."""
    return [values.to_numpy(zero_copy_only=False) for values in columns]
