"""Writers for Parquet tables and CSV reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from larder.functions.values import quoted
from larder.sources.filesystem import Location
from larder.sources.parquet import escape_glob


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return the stored table.

    Rebalancing colocates each partition's rows to avoid small files, and splits large partitions across several
    tasks. It requires a shuffle, so disable it when there are only a few output partitions.
    """
    out_df = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    out_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return stored_df.selectExpr(*map(quoted, df.columns)) if partition_by else stored_df


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions for which `df` has rows."""
    writer = (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partition_by).parquet(path)


def write_csv_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite the directory at `path` with a single CSV file with a header, and return the stored rows.

    A single task writes the file, so use this only for reports of bounded size, such as one row per feature.
    """
    sorted_df = (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .selectExpr(*map(quoted, columns))
    )
    options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    sorted_df.write.mode("overwrite").options(**options).csv(path)
    return (
        df.sparkSession.read.schema(sorted_df.schema)
        .options(**options, multiLine=True)
        .csv(escape_glob(path))
    )


def require_non_overlapping_paths(source: Location, target: Location) -> None:
    """Raise `ValueError` if overwriting `target` would delete `source`."""
    if f"{source.uri}/".startswith(f"{target.uri.rstrip('/')}/"):
        raise ValueError(
            f"writing to {target.path} would replace the input {source.path}"
        )
