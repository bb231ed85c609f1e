"""A `pyspark.ml` estimator for boosted trees, compatible with Pipeline, CrossValidator and the evaluators."""

from dataclasses import asdict, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from larder.models.ensemble import TreeEnsemble
from larder.models.scoring import Predictor
from larder.models.store import load_model, save_model
from larder.training.boosting import fit_model
from larder.training.data import split_features_label
from larder.training.params import BoostingParams


def _param(name: str, converter) -> Param:
    return Param(Params._dummy(), name, f"{name}, as in BoostingParams", converter)


class BoostedTreesModel(
    Model, HasPredictionCol, HasProbabilityCol, MLReadable, MLWritable
):
    """Appends a prediction column (a double, as in other `pyspark.ml` models) and an array of class probabilities."""

    def __init__(self, ensemble: TreeEnsemble | None = None, **params):
        super().__init__()
        self.ensemble = ensemble
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictions = Predictor(dataset.sparkSession, self.ensemble).likelihoods(
            dataset
        )
        return dataset.withColumns(
            {
                self.getPredictionCol(): predictions["prediction"].cast("double"),
                self.getProbabilityCol(): predictions["probabilities"],
            }
        )


class BoostedTreesClassifier(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Multiclass boosted trees on scalar numeric columns. `inputCols` defaults to every column except the label."""

    n_estimators = _param("n_estimators", TypeConverters.toInt)
    max_depth = _param("max_depth", TypeConverters.toInt)
    learning_rate = _param("learning_rate", TypeConverters.toFloat)
    subsample = _param("subsample", TypeConverters.toFloat)
    colsample_bytree = _param("colsample_bytree", TypeConverters.toFloat)
    reg_lambda = _param("reg_lambda", TypeConverters.toFloat)
    min_child_weight = _param("min_child_weight", TypeConverters.toFloat)
    seed = _param("seed", TypeConverters.toInt)
    max_bins = _param("max_bins", TypeConverters.toInt)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**asdict(BoostingParams()))
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        label = self.getLabelCol()
        features = (
            self.getInputCols()
            if self.isSet(self.inputCols)
            else split_features_label(dataset, label)
        )
        params = BoostingParams(
            **{
                field.name: self.getOrDefault(field.name)
                for field in fields(BoostingParams)
            }
        )
        ensemble = fit_model(dataset, features, label, params)
        output_cols = {
            "predictionCol": self.getPredictionCol(),
            "probabilityCol": self.getProbabilityCol(),
        }
        return BoostedTreesModel(ensemble, **output_cols)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.ensemble, f"{path}/ensemble")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> BoostedTreesModel:
        model = super().load(path)
        model.ensemble = load_model(self.sparkSession, f"{path}/ensemble")
        return model
