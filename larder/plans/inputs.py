"""Shared inputs for the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.models.scoring import Predictor
from larder.models.store import ModelCatalog, ModelRegistry
from larder.operators.cleaning import preprocess
from larder.operators.requests import parse_records
from larder.sources.tables import read_table, repartition_small_input, table_path
from larder.training.params import BoostingParams
from larder.workspace import scratch_path

# A small model for experiments, trading some accuracy for faster repeated fits.
QUICK_PARAMS = BoostingParams(n_estimators=20, max_depth=4, learning_rate=0.3)
N_REPORTED_FEATURES = 5


def raw_foods_path(data_dir: str) -> str:
    return table_path(data_dir, "raw_foods")


def read_raw_foods(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    foods = read_table(spark, data_dir, "raw_foods")
    return repartition_small_input(foods, raw_foods_path(data_dir)) if spread else foods


def load_preprocessed_foods(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = (), spread: bool = False
) -> DataFrame:
    foods = preprocess(read_raw_foods(spark, data_dir), keep)
    return repartition_small_input(foods, raw_foods_path(data_dir)) if spread else foods


def read_captured_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")


def read_captured_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_captured_requests(spark, data_dir))


def load_model_catalog(spark: SparkSession, data_dir: str) -> ModelCatalog:
    return ModelCatalog(
        read_table(spark, data_dir, "model_versions"),
        read_table(spark, data_dir, "model_nodes"),
    )


def load_current_predictor(spark: SparkSession, data_dir: str) -> Predictor:
    return Predictor(spark, load_model_catalog(spark, data_dir).current())


def create_registry_with_current_model(
    spark: SparkSession, data_dir: str
) -> ModelRegistry:
    """Create a registry with the catalog's current model published and promoted to serving."""
    registry = ModelRegistry(spark, scratch_path(spark, "registry"))
    registry.promote(registry.publish(load_model_catalog(spark, data_dir).current()))
    return registry


def output_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path for a query's output."""
    return f"{scratch_path(spark, 'output')}/{name}"
