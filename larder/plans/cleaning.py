"""Queries that clean the raw foods, globally or per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.jobs import datasets, merging
from larder.operators import cleaning, grading, outliers
from larder.plans.inputs import (
    output_path,
    load_preprocessed_foods,
    read_raw_foods,
    raw_foods_path,
)
from larder.schema import FEATURES, FILE_KEY, LABEL, NUTRIENTS, RATIO, VERSION_KEY
from larder.sources.raw_files import export_raw_files
from larder.sources.tables import read_table
from larder.training import data

MEASURED_COLUMNS = ("serving_g", *NUTRIENTS)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the input columns for preprocessing: the nutrients, then the grade."""
    return cleaning.select_columns(read_raw_foods(spark, data_dir), [*NUTRIENTS, LABEL])


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw foods that have a null or NaN in any column."""
    complete_rows = cleaning.drop_missing(read_raw_foods(spark, data_dir))
    return complete_rows.select("product_id", "file_id", "category", *NUTRIENTS, LABEL)


def filter_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw foods whose declared grade is a letter from a to e."""
    return cleaning.filter_valid_labels(read_raw_foods(spark, data_dir)).select(
        *VERSION_KEY, LABEL
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw foods with a valid grade and label-encode it."""
    return cleaning.encode_labels(read_raw_foods(spark, data_dir)).select(
        *VERSION_KEY, LABEL
    )


def ratio_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fat-to-carbohydrate ratio of every raw food."""
    return cleaning.add_ratio(read_raw_foods(spark, data_dir)).select(
        *VERSION_KEY, "fat_100g", "carbohydrates_100g", RATIO
    )


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR bounds and outlier counts for every measured column."""
    return outliers.fence_report(read_raw_foods(spark, data_dir), MEASURED_COLUMNS)


def iqr_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR bounds for every nutrient in a single scan."""
    return outliers.fences_table(
        spark, outliers.estimated_fences(read_raw_foods(spark, data_dir), NUTRIENTS)
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw foods with an outlier in any measured column. Missing values do not count as outliers."""
    return outliers.remove_outliers(
        read_raw_foods(spark, data_dir).select(
            "product_id", "file_id", *MEASURED_COLUMNS
        ),
        MEASURED_COLUMNS,
    )


def remove_outliers_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw foods that are outliers within their own category."""
    foods = read_raw_foods(spark, data_dir).select("product_id", "category", *NUTRIENTS)
    return outliers.remove_outliers(foods, NUTRIENTS, by=["category"])


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preprocessed foods with their product ids, as a single lazy plan that writes nothing."""
    return load_preprocessed_foods(spark, data_dir, ["product_id"])


def preprocess_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the preprocessed table."""
    return datasets.preprocess_dataset(
        spark, raw_foods_path(data_dir), output_path(spark, "preprocessed")
    ).table


def preprocess_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the preprocessed table, using approximate IQR bounds."""
    path = output_path(spark, "preprocessed")
    return datasets.preprocess_dataset(
        spark, raw_foods_path(data_dir), path, keep=["product_id"], exact=False
    ).table


def split_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training columns of the preprocessed foods: the features in table order, then the label."""
    table = load_preprocessed_foods(spark, data_dir, ["product_id"])
    return table.select(
        *data.split_features_label(table, LABEL, ["product_id"]),
        col(LABEL).alias("label")
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each preprocessing step."""
    foods = read_raw_foods(spark, data_dir)
    return cleaning.Preprocessor.fit(foods).stage_counts(foods)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that preprocessing drops, each with its rejection reason and invalid columns."""
    rejects = datasets.quarantine_rejects(
        read_raw_foods(spark, data_dir), output_path(spark, "quarantine")
    )
    return rejects.select(*VERSION_KEY, "reason", "bad_columns")


def grade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the food count, mean sugar and median ratio per grade after cleaning."""
    return grading.grade_profile(load_preprocessed_foods(spark, data_dir))


def merge_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw foods to a raw zone and merge its partitions into one feature table."""
    root = output_path(spark, "raw")
    export_raw_files(
        read_raw_foods(spark, data_dir).select(*FILE_KEY, *NUTRIENTS),
        root,
        output_path(spark, "staging"),
    )
    return merging.merge_partitions(spark, root, output_path(spark, "merged")).table


def merge_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-file merge with label-encoded grades."""
    merged = merging.merge_labelled(
        read_raw_foods(spark, data_dir), output_path(spark, "merged")
    )
    return merged.select("product_id", "data_year", "country", *NUTRIENTS, LABEL, RATIO)


def merge_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table after upserting a later batch that replaces some files and adds others."""
    table = merging.MergedTable(spark, output_path(spark, "merged"))
    for source_name in ("raw_foods", "resent_foods"):
        table.upsert(read_table(spark, data_dir, source_name))
    return table.read()


def file_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per raw file, what the merge drops and where the file's IQR bounds disagree with the global ones."""
    return cleaning.file_cleaning_report(read_raw_foods(spark, data_dir))


def batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged features as JSON request bodies for the batch endpoint."""
    merged = cleaning.clean_by_file(read_raw_foods(spark, data_dir)).select(*FEATURES)
    return datasets.export_request_bodies(merged, output_path(spark, "bodies"))
