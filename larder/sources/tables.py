"""Read named tables from a data directory and create small local DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.filesystem import Location

# A file below this size may have too few row groups to use all cores, and is cheap to repartition.
REPARTITION_THRESHOLD_BYTES = 2**29
TARGET_PARTITION_BYTES = 2**18


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_small_input(df: DataFrame, source_path: str) -> DataFrame:
    """Repartition input from a single small file to parallelize expensive row-wise work such as scoring.

    Larger sources already have enough splits and are returned without a shuffle.
    """
    source = Location(df.sparkSession, source_path)
    if not source.is_file() or source.size() >= REPARTITION_THRESHOLD_BYTES:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(parallelism, 2 + source.size() // TARGET_PARTITION_BYTES))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
