"""Refit a model's leaf values on new data while keeping its splits."""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from larder.models.ensemble import NODE_KEY, TreeEnsemble
from larder.models.routing import Forest
from larder.training.blocks import Block, Rows, Sums
from larder.training.data import Binning, TrainingData
from larder.training.histograms import PendingTrees

# Refitted values this close to zero are treated as rounding error and set to zero.
EPSILON = 1e-9


@dataclass(frozen=True)
class RefreshedModel:
    """The refitted model and a DataFrame with one row per leaf: boost_round, class_code, node_no, n_rows, new_value."""

    model: TreeEnsemble
    leaves: DataFrame


def refresh_leaves(
    model: TreeEnsemble,
    df: DataFrame,
    label: str,
    learning_rate: float = 0.1,
    reg_lambda: float = 1.0,
) -> RefreshedModel:
    """Refit each leaf with one Newton step on the rows that reach it, round by round, starting from zero scores.

    Each round depends on the previous round's values, so it needs its own pass. A pass returns three sums per leaf.
    """
    spark = df.sparkSession
    data = TrainingData(df, model.feature_names, label, model.classes)
    slicer = _RoundSlicer(model)
    n_rows, gradient, hessian = sums = np.zeros((3, model.nodes.num_rows))
    values = np.zeros(model.nodes.num_rows)
    stored_rounds = n_evaluations = 0
    with data.blocks([Binning(0, model.feature_names, model.scorer.edges)]) as table:
        for i in range(model.scorer.n_rounds):
            if n_evaluations > table.rewrite_cost(data.n_rows[0]):
                table.rewrite({0: slicer.trees(values, stored_rounds, i, i).scores})
                stored_rounds, n_evaluations = i, 0
            trees, nodes = slicer.trees(values, stored_rounds, i, i + 1), slicer.nodes(
                i, i + 1
            )
            (sums[:, nodes],) = table.summarise(
                {0: _LeafSums(trees, nodes.stop - nodes.start)}
            )[0]
            values[nodes] = (
                -learning_rate
                * gradient[nodes]
                / np.maximum(hessian[nodes] + reg_lambda, 1e-12)
            )
            n_evaluations += trees.n_finished * data.n_rows[0]

    values[np.abs(values) <= EPSILON] = 0
    structure = model.nodes.drop_columns(["leaf_value", "cover"])
    refreshed_nodes = structure.append_column("leaf_value", [values]).append_column(
        "cover", [hessian]
    )
    stats = (
        structure.select(NODE_KEY)
        .append_column("n_rows", [n_rows.astype(int)])
        .append_column("new_value", [values])
    )
    leaves_df = spark.createDataFrame(stats.filter(model.scorer.forest.left < 0))
    params = {**model.params, "learning_rate": learning_rate}
    return RefreshedModel(
        replace(model, nodes=refreshed_nodes, params=params), leaves_df
    )


class _RoundSlicer:
    """Extracts ranges of boosting rounds from a model whose nodes are ordered by round."""

    def __init__(self, model: TreeEnsemble):
        self._scorer = model.scorer
        self._roots = np.sort(model.scorer.forest.roots).reshape(
            model.scorer.n_rounds, -1
        )
        self._starts = [*self._roots[:, 0].tolist(), model.nodes.num_rows]
        self._n_bins = Binning(0, model.feature_names, model.scorer.edges).n_bins

    def nodes(self, start: int, end: int) -> slice:
        return slice(self._starts[start], self._starts[end])

    def trees(
        self, leaf_values: np.ndarray, start: int, first_unfinished: int, end: int
    ) -> PendingTrees:
        forest = self._scorer.forest
        nodes = self.nodes(start, end)
        n_outputs = self._roots.shape[1]
        left, right = (
            np.maximum(children[nodes] - nodes.start, -1)
            for children in (forest.left, forest.right)
        )
        roots = self._roots[start:end].ravel() - nodes.start
        return PendingTrees(
            Forest(
                roots,
                forest.feature[nodes],
                forest.cut[nodes],
                forest.missing_left[nodes],
                left,
                right,
            ),
            leaf_values[nodes],
            n_finished=(first_unfinished - start) * n_outputs,
            n_classes=len(self._scorer.classes),
            n_outputs=n_outputs,
            n_features=len(self._scorer.edges),
            n_bins=self._n_bins,
        )


class _LeafSumsPart(NamedTuple):
    """The single partition of a round's sums. They are no larger than its trees, so they are collected in full."""

    n_cells: int

    def completed(self, sums: Sums, previous: Sums | None) -> Sums:
        return sums

    def result(self, sums: Sums) -> np.ndarray:
        return sums.figures


@dataclass
class _LeafSums:
    """Aggregates row counts, gradients and hessians for the last `n_cells` nodes, which form the unfinished round."""

    trees: PendingTrees
    n_cells: int
    gatherings = ()
    builds_on_earlier = False

    @property
    def parts(self) -> dict[int, _LeafSumsPart]:
        return {0: _LeafSumsPart(self.n_cells)}

    def standalone(self) -> "_LeafSums":
        return self

    def divided(self, target_cells: int) -> "_LeafSums":
        return self

    def add_to(self, figures: np.ndarray, block: Block, row_buffer: list[Rows]) -> None:
        figures += self.of(block).figures

    def of(self, block: Block | None, row_buffer: list[Rows] | None = None) -> Sums:
        sums = np.zeros((3, len(self.trees.leaf_values)))
        for rows, scores, nodes in self.trees.route(block) if block else []:
            gradient, hessian = self.trees.derivatives(scores, block.labels[rows])
            for total, weights in zip(sums, (None, gradient.ravel(), hessian.ravel())):
                total += np.bincount(nodes.ravel(), weights, len(total))
        return Sums(np.arange(self.n_cells), sums[:, -self.n_cells :])
