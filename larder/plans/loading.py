"""Queries that read, write and sample tables."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs import datasets
from larder.operators import sampling
from larder.operators.cleaning import nutrient_coverage
from larder.plans.inputs import (
    output_path,
    load_preprocessed_foods,
    read_raw_foods,
    raw_foods_path,
)
from larder.schema import LABEL, NUTRIENTS, VERSION_KEY
from larder.sources.filesystem import Location
from larder.sources.parquet import load_dataset, load_parquet
from larder.sources.sinks import write_csv_report, write_table
from larder.sources.tables import read_table

SAMPLE_FRACTION = 0.25

_FOOD_COLUMNS = (*VERSION_KEY, "product_name", *NUTRIENTS, LABEL)
_GRADE_EXPR = f"int({LABEL}) AS grade"


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read selected columns of the raw foods; the others are pruned from the scan."""
    return load_parquet(spark, raw_foods_path(data_dir)).select(*_FOOD_COLUMNS)


def scan_parquet_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw foods from an unpartitioned directory of Parquet files."""
    return load_parquet(
        spark,
        _write_flat_folder(
            read_raw_foods(spark, data_dir, spread=True).select(*_FOOD_COLUMNS)
        ),
    )


def scan_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw foods by URI from a dataset partitioned by year and country."""
    columns = ("product_id", "data_year", "country", "product_name", *NUTRIENTS, LABEL)
    path = output_path(spark, "dataset")
    foods = read_raw_foods(spark, data_dir).select(*columns)
    write_table(foods.withColumnRenamed("data_year", "year"), path, ["year", "country"])
    return (
        load_dataset(spark, Location(spark, path).uri)
        .withColumnRenamed("year", "data_year")
        .select(*columns)
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current and legacy foods from one directory, reconciling their different columns and types."""
    directory = output_path(spark, "mixed")
    for name in ("raw_foods", "legacy_foods"):
        read_table(spark, data_dir, name).write.mode("append").parquet(directory)
    return load_parquet(spark, directory).select(
        "product_id", "country", *NUTRIENTS, "salt_100g", LABEL
    )


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw foods to the Parquet sink and read them back."""
    return write_table(
        read_raw_foods(spark, data_dir).select(*_FOOD_COLUMNS),
        output_path(spark, "foods"),
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report of data coverage per nutrient and read it back."""
    coverage = nutrient_coverage(read_raw_foods(spark, data_dir), by=[])
    return write_csv_report(
        coverage, output_path(spark, "coverage"), ["feature"], coverage.columns
    )


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an exact 25% sample of a directory of raw foods."""
    directory = _write_flat_folder(read_raw_foods(spark, data_dir, spread=True))
    result = datasets.build_dataset(
        spark, directory, output_path(spark, "dataset"), SAMPLE_FRACTION
    )
    return result.table.select(*_FOOD_COLUMNS)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 25% of the raw foods, using the default seed."""
    return sampling.sample_exact(
        read_raw_foods(spark, data_dir).select(*_FOOD_COLUMNS), SAMPLE_FRACTION
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every raw food a position in a seeded random order."""
    return sampling.shuffle_rows(
        read_raw_foods(spark, data_dir).select(*VERSION_KEY, "product_name")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a train/test split and return every preprocessed food with its subset."""
    split = datasets.store_split(
        load_preprocessed_foods(spark, data_dir, VERSION_KEY),
        output_path(spark, "split"),
    )
    return split.selectExpr(*VERSION_KEY, _GRADE_EXPR, "subset")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every preprocessed food to a stratified cross-validation fold."""
    folds = sampling.stratified_folds(
        load_preprocessed_foods(spark, data_dir, VERSION_KEY), LABEL
    )
    return folds.selectExpr(*VERSION_KEY, _GRADE_EXPR, "fold")


def _write_flat_folder(foods: DataFrame) -> str:
    directory = output_path(foods.sparkSession, "files")
    foods.write.parquet(directory)
    return directory
