"""Hyperparameters for training gradient-boosted trees."""

from dataclasses import dataclass

from larder.operators.sampling import DEFAULT_SEED

DEFAULT_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """
    n_estimators: number of boosting rounds; each adds one tree per class, or a single tree for binary classification.
    max_depth: maximum number of splits on any root-to-leaf path.
    learning_rate: shrinkage factor applied to every leaf value.
    subsample, colsample_bytree: fraction of rows and of features sampled for each tree.
    reg_lambda: L2 penalty on leaf values.
    min_child_weight: minimum hessian sum required in each child of a split.
    max_bins: quantile bins per feature, including the missing-value bin, regardless of table size.
    """

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    seed: int = DEFAULT_SEED
    max_bins: int = DEFAULT_BINS

    def __post_init__(self):
        if self.n_estimators < 1 or self.max_depth < 1:
            raise ValueError("n_estimators and max_depth must be at least 1")
        if not (0 < self.subsample <= 1 and 0 < self.colsample_bytree <= 1):
            raise ValueError(
                "subsample and colsample_bytree must lie above 0 and at most at 1"
            )
        if self.learning_rate <= 0 or self.reg_lambda < 0 or self.min_child_weight < 0:
            raise ValueError(
                "learning_rate must be positive; reg_lambda and min_child_weight must not be negative"
            )
        if not 3 <= self.max_bins <= 4096:
            raise ValueError("max_bins must be from 3 to 4096")
