"""Exact per-feature Shapley values (TreeSHAP) for each row's predicted class (Lundberg et al. 2020).

The value of a feature subset is the expected class score when splits on those features follow the row and all other
splits take the cover-weighted average of their children. A leaf's weight is then a product with one factor per feature
on its path, so its Shapley values are integrals of polynomials (Owen 1972), which Gauss-Legendre quadrature evaluates
exactly with a few points.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, posexplode_outer

from larder.functions.values import column
from larder.models.ensemble import Scorer, TreeEnsemble
from larder.models.scoring import feature_columns
from larder.session import ship_library

# Values within this tolerance of zero are treated as floating-point error.
CONTRIBUTION_EPSILON = 1e-9
CONDITIONS_PER_SLICE = 2**16


class _PathCondition(NamedTuple):
    """A path's condition on one feature: bin range [low, high), whether missing values match, and cover fraction."""

    low: int
    high: int
    takes_missing: bool = True
    share: float = 1.0


def explain_predictions(
    df: DataFrame, model: TreeEnsemble, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row (`keep`..., prediction, feature, contribution, base_score) per input row and feature.

    `base_score` and a row's contributions sum to the score of its predicted class. No shuffle is required.
    """
    ship_library(df.sparkSession)
    explainer = df.sparkSession.sparkContext.broadcast(
        Explainer(model.scorer, model.nodes["cover"].to_numpy())
    )

    @arrow_udf("prediction int, base_score double, contributions array<double>")
    def explain(*features: pa.Array) -> pa.Array:
        predictions, base_scores, shap_values = explainer.value.explain(
            [arr.to_numpy(zero_copy_only=False) for arr in features]
        )
        contributions = pa.ListArray.from_arrays(
            np.arange(0, shap_values.size + 1, shap_values.shape[1]),
            shap_values.ravel(),
        )
        return pa.StructArray.from_arrays(
            [predictions, base_scores, contributions],
            ["prediction", "base_score", "contributions"],
        )

    keep_cols = [column(name) for name in keep]
    explained_df = df.select(
        *keep_cols, explain(*feature_columns(df, model.feature_names)).alias("_why")
    )
    exploded_df = explained_df.select(
        "*", posexplode_outer("_why.contributions").alias("_place", "contribution")
    )
    feature = lit(list(model.feature_names))[col("_place")].alias("feature")
    return exploded_df.select(
        *keep_cols, "_why.prediction", feature, "contribution", "_why.base_score"
    )


class Explainer:
    """Computes Shapley values on executors. Each class's paths are built and cached when it is first predicted."""

    def __init__(self, scorer: Scorer, covers: np.ndarray):
        self._scorer, self._covers = scorer, covers
        self._paths: dict[int, list[_Paths]] = {}

    def explain(
        self, features: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted classes, base scores and contributions (rows x features)."""
        predicted_codes = self._scorer.scores(features).argmax(axis=1)
        bins = self._scorer.bins(features)
        base_scores = np.zeros(len(predicted_codes))
        contributions = np.zeros(bins.shape)
        for class_code in np.intersect1d(predicted_codes, self._scorer.outputs):
            if class_code not in self._paths:
                self._paths[class_code] = self._lay_out(class_code)
            rows = np.flatnonzero(predicted_codes == class_code)
            for paths in self._paths[class_code]:
                base_scores[rows] += paths.base_score
                contributions[:, rows] += paths.contributions(
                    bins[:, rows], self._scorer.n_bins - 1
                )
        for values in (base_scores, contributions):
            values[np.abs(values) <= CONTRIBUTION_EPSILON] = 0
        return self._scorer.classes[predicted_codes], base_scores, contributions.T

    def _lay_out(self, class_code: int) -> list["_Paths"]:
        scorer = self._scorer
        leaves_by_path_length = defaultdict(list)
        for root in scorer.forest.roots[
            scorer.outputs.repeat(scorer.n_rounds) == class_code
        ]:
            for leaf, conditions in self._leaves(root, {}):
                leaves_by_path_length[len(conditions)].append(
                    (scorer.leaf_values[leaf], conditions)
                )
        return [
            _Paths(leaves, len(scorer.edges))
            for leaves in leaves_by_path_length.values()
        ]

    def _leaves(
        self, node: int, conditions: dict[int, _PathCondition]
    ) -> Iterator[tuple[int, dict[int, _PathCondition]]]:
        forest = self._scorer.forest
        if forest.left[node] < 0:
            yield node, conditions
            return
        feature = forest.feature[node]
        cut = forest.cut[node]
        children = [forest.left[node], forest.right[node]]
        covers = self._covers[children]
        child_shares = covers / covers.sum() if covers.min() > 0 else (0.5, 0.5)
        low, high, takes_missing, share = conditions.get(
            feature, _PathCondition(0, self._scorer.n_bins - 1)
        )
        branches = (low, min(high, cut), forest.missing_left[node]), (
            max(low, cut),
            high,
            not forest.missing_left[node],
        )
        for child, child_share, (*bounds, is_default_branch) in zip(
            children, child_shares, branches
        ):
            child_condition = _PathCondition(
                *bounds, takes_missing and is_default_branch, share * child_share
            )
            yield from self._leaves(child, conditions | {feature: child_condition})


class _Paths:
    """Root-to-leaf paths that test the same number of features, stored as arrays (leaves x conditions).

    If each feature is included with probability t, a condition has weight `share * (1 - t)`, plus t if the row meets it.
    A feature's Shapley value is the integral over t of the leaf weight's derivative with respect to that feature's t.
    """

    def __init__(
        self, leaves: list[tuple[float, dict[int, _PathCondition]]], n_features: int
    ):
        leaf_values = np.array([value for value, _ in leaves])
        self._features = np.array(
            [list(conditions) for _, conditions in leaves], np.intp
        )
        fields = np.array(
            [list(conditions.values()) for _, conditions in leaves]
        ).reshape(*self._features.shape, 1, 4)
        self._low = fields[..., 0].astype(np.int32)
        self._high = fields[..., 1].astype(np.int32)
        self._takes_missing = fields[..., 2].astype(bool)
        share = fields[..., 3]
        self.base_score = leaf_values @ share[:, :, 0].prod(axis=1)

        points, weights = np.polynomial.legendre.leggauss(
            max(1, (self._features.shape[1] + 1) // 2)
        )
        inclusion_prob = (points + 1) / 2
        unmet = share * (1 - inclusion_prob)
        met = share * (1 - inclusion_prob) + inclusion_prob
        self._log_unmet = np.log(unmet).sum(axis=1)[:, :, None]
        self._log_gain = np.log(met / unmet).transpose(0, 2, 1)
        scale = leaf_values[:, None, None] * weights / 2
        self._slope_met = scale * (1 - share) / met
        self._slope_unmet = -scale / (1 - inclusion_prob)
        self._by_feature = (
            np.arange(n_features)[:, None] == self._features.ravel()
        ).astype(float)

    def contributions(self, bins: np.ndarray, missing_bin: int) -> np.ndarray:
        """Return the Shapley values summed over leaves (features x rows)."""
        shap_values = np.zeros(bins.shape)
        batch_size = max(16, CONDITIONS_PER_SLICE // max(1, self._features.size))
        for start in range(0, bins.shape[1] if self._features.size else 0, batch_size):
            path_bins = bins[:, start : start + batch_size].astype(np.int32)[
                self._features
            ]
            is_met = (path_bins >= self._low) & (path_bins < self._high) | (
                path_bins == missing_bin
            ) & self._takes_missing
            weight = np.exp(self._log_unmet + self._log_gain @ is_met.astype(float))
            slopes = np.where(
                is_met, self._slope_met @ weight, self._slope_unmet @ weight
            )
            shap_values[:, start : start + batch_size] = (
                self._by_feature @ slopes.reshape(self._features.size, -1)
            )
        return shap_values
