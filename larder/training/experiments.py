"""Experiments that fit several models in shared passes and evaluate each on held-out rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from larder.functions.values import column
from larder.models.scoring import PredictorSet
from larder.operators.sampling import (
    DEFAULT_TEST_SIZE,
    nested_samples,
    stored_draws,
    train_test_split,
)
from larder.sources.tables import create_local_df
from larder.training.boosting import FitSpec, fit_together
from larder.training.data import TrainingData
from larder.training.params import BoostingParams
from larder.workspace import materialize

MAX_PERIODS = 200


class Experiments:
    """Runs evaluation experiments on one labelled DataFrame with fixed hyperparameters."""

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        classes: Sequence[int],
        params: BoostingParams,
        test_size: float = DEFAULT_TEST_SIZE,
    ):
        self._table = df
        self._features = features
        self._label = label
        self._classes = classes
        self._params = params
        self._test_size = test_size

    def learning_curve(self, fractions: Sequence[float]) -> DataFrame:
        """Return the test accuracy of models trained on nested, exact-size samples of the training split."""
        df, is_test = self._split()
        data = self._data(
            df,
            [
                ~is_test & in_sample
                for in_sample in nested_samples(df.filter(~is_test), fractions)
            ],
        )
        fits = {
            subset: FitSpec(self._params, subset) for subset in range(len(fractions))
        }
        accuracy = self._accuracies(df, data, fits, dict.fromkeys(fits, is_test))
        n_test = df.filter(is_test).count()
        return create_local_df(
            data.spark,
            [
                (float(fraction), data.n_rows[key], n_test, accuracy.get(key))
                for key, fraction in enumerate(fractions)
            ],
            "sample_fraction double, n_train bigint, n_test bigint, accuracy double",
        )

    def top_features(self, ranking: Sequence[str], sizes: Sequence[int]) -> DataFrame:
        """Return the test accuracy using only the top N features in `ranking`, for each N in `sizes`."""
        df, is_test = self._split()
        data = self._data(df, [~is_test])
        fits = {
            top_n: FitSpec(self._params, features=ranking[:top_n]) for top_n in sizes
        }
        accuracy = self._accuracies(df, data, fits, dict.fromkeys(fits, is_test))
        n_test = df.filter(is_test).count()
        return create_local_df(
            data.spark,
            [
                (
                    top_n,
                    ",".join(ranking[:top_n]),
                    data.n_rows[0],
                    n_test,
                    accuracy.get(top_n),
                )
                for top_n in sizes
            ],
            "top_n int, feature_names string, n_train bigint, n_test bigint, accuracy double",
        )

    def backtest(self, period: str) -> DataFrame:
        """Return expanding-window accuracy for each period after the first, training on all earlier periods."""
        spark = self._table.sparkSession
        period_col = column(period)
        uses_subsampling = self._params.subsample < 1
        df = (
            stored_draws(self._table, self._params.seed)
            if uses_subsampling
            else materialize(self._table, "backtest")
        )
        counts = sorted(
            df.filter(period_col.isNotNull())
            .groupBy(period_col)
            .count()
            .limit(MAX_PERIODS + 1)
            .collect()
        )
        if len(counts) > MAX_PERIODS:
            raise ValueError(f"a backtest covers at most {MAX_PERIODS} periods")
        folds = dict(enumerate(counts[1:]))
        data = self._data(df, [period_col < value for value, _ in folds.values()])
        fits = {key: FitSpec(self._params, key) for key in folds}
        accuracy = self._accuracies(
            df,
            data,
            fits,
            {key: period_col == value for key, (value, _) in folds.items()},
        )
        return create_local_df(
            spark,
            [
                (value, data.n_rows[key], n_test, accuracy.get(key))
                for key, (value, n_test) in folds.items()
            ],
            f"period {dict(df.dtypes)[period]}, n_train bigint, n_test bigint, accuracy double",
        ).withColumnRenamed("period", period)

    def _split(self) -> tuple[DataFrame, Column]:
        return (
            train_test_split(self._table, self._test_size, self._params.seed),
            col("subset") == "test",
        )

    def _data(self, df: DataFrame, subsets: Sequence[Column]) -> TrainingData:
        return TrainingData(df, self._features, self._label, self._classes, subsets)

    def _accuracies(
        self,
        df: DataFrame,
        data: TrainingData,
        fits: Mapping[int, FitSpec],
        test_filters: Mapping[int, Column],
    ) -> dict[int, float]:
        """Train each model and return its test accuracy. Skip fits whose training rows have fewer than two classes."""
        keys = [
            key for key, fit in fits.items() if data.n_classes_seen[fit.subset] >= 2
        ]
        models = {
            keys[idx]: model
            for idx, model in fit_together(data, [fits[key] for key in keys])
        }
        if not models:
            return {}
        metrics_df = PredictorSet(data.spark, models).quality(
            df, self._label, test_filters
        )
        return {row.model_id: row.accuracy for row in metrics_df.collect()}
