"""Sparse multinomial logistic regression by follow-the-regularised-leader (McMahan et al. 2013), with calibration.

In each epoch, every shard of the examples trains from the same state, and Spark averages their updates
(iterative parameter mixing, McDonald et al. 2010). The driver holds only the state, which is the size of the model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log

from larder.llm.arrays import map_batches, lengths_to_offsets
from larder.llm.char_ngrams import SparseRows
from larder.session import ship_library

_TEMPERATURES = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-weight learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 16


def fit_weights(
    examples: DataFrame, n_classes: int, n_features: int, params: FtrlParams
) -> np.ndarray:
    """Fit one weight vector per class from rows of `shard`, `draw` (sort order), `label`, `features` and `values`."""
    ship_library(examples.sparkSession)
    state = np.zeros((2, n_classes, n_features), np.float32)
    for _ in range(params.epochs):
        bc_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            delta = (
                _run_epoch(shard.sort_by("draw"), bc_state.value.copy(), params)
                - bc_state.value
            ).reshape(2, -1)
            indices = np.flatnonzero(delta.any(axis=0))
            return pa.table([indices, *delta[:, indices]], names=["cell", "z", "n"])

        deltas = examples.groupBy("shard").applyInArrow(
            train_shard, "cell long, z float, n float"
        )
        indices, *means = (
            values.to_numpy()
            for values in deltas.groupBy("cell").avg("z", "n").toArrow().columns
        )
        state.reshape(2, -1)[:, indices] += np.array(means, np.float32)
        bc_state.destroy()
    return _compute_weights(state, params)


def fit_temperature(examples: DataFrame, n_examples: int, weights: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on held-out examples, or 1 if there are none.

    Targets use Laplace smoothing, so that perfectly separated examples do not drive the temperature to zero.
    """
    bc_weights = examples.sparkSession.sparkContext.broadcast(weights)
    eps = len(weights) / (n_examples + len(weights))

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            logits = _to_sparse_rows(batch).times(bc_weights.value).astype(float)
            n_classes = logits.shape[1]
            targets = (1 - eps) * np.eye(n_classes)[
                batch["label"].to_numpy()
            ] + eps / n_classes
            yield [
                _TEMPERATURES,
                [-(targets * log_softmax(logits / t)).sum() for t in _TEMPERATURES],
            ]

    grouped = map_batches(
        examples, compute_losses, "temperature double, loss double"
    ).groupBy("temperature")
    best = (
        grouped.agg(F.round(F.sum("loss"), 9).alias("loss"))
        .orderBy("loss", F.abs(log("temperature")))
        .first()
    )
    return best.temperature if best else 1.0


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _run_epoch(shard: pa.Table, state: np.ndarray, params: FtrlParams) -> np.ndarray:
    """Update the state in mini-batches, changing only the features present in each batch."""
    for batch in shard.combine_chunks().to_batches(params.batch_size):
        rows = _to_sparse_rows(batch)
        active_features, local_indices = np.unique(rows.features, return_inverse=True)
        z, n = state[:, :, active_features]
        weights = _compute_weights((z, n), params)
        errors = np.exp(
            log_softmax(
                SparseRows(rows.offsets, local_indices, rows.values).times(weights)
            )
        )
        errors[np.arange(len(batch)), batch["label"].to_numpy()] -= 1
        gradient = np.stack(
            [
                np.bincount(local_indices, rows.per_value(error) * rows.values)
                for error in errors.T
            ]
        )
        new_n = n + gradient**2
        state[:, :, active_features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / params.alpha * weights,
            new_n,
        )
    return state


def _compute_weights(state, params: FtrlParams) -> np.ndarray:
    """Compute the FTRL weights under the elastic-net penalty. A weight is exactly zero where `abs(z) <= l1`."""
    z, n = state
    return (
        -np.sign(z)
        * np.maximum(np.abs(z) - params.l1, 0)
        / ((params.beta + np.sqrt(n)) / params.alpha + params.l2)
    )


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    offsets = lengths_to_offsets(pc.list_value_length(batch["features"]).to_numpy())
    return SparseRows(
        offsets,
        batch["features"].flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )
