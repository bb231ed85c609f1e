"""Read and write raw zone Parquet files in `year*/country*/` directories."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract

from larder.functions.values import column
from larder.schema import FILE_KEY, NUTRIENTS, require_columns
from larder.session import get_shuffle_partitions
from larder.sources.filesystem import Location
from larder.sources.parquet import ParquetFiles

RAW_FOLDER_GLOB = "year*/country*"
RAW_FILE_GLOB = f"{RAW_FOLDER_GLOB}/*.parquet"
SOURCE_FILE = "source_file"

_FILE_MOVE_THREADS = 8


class RawFiles:
    """Reader for `year*/country*/*.parquet` files under a root. Raises `FileNotFoundError` if none match."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = ParquetFiles(spark, root, RAW_FOLDER_GLOB)

    def __len__(self) -> int:
        return self._files.count

    def read(
        self, nutrients: Sequence[str] = NUTRIENTS, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return `source_file`, `keep_cols` and the nutrients cast to double. Fails if any file lacks a column."""

        def project(df: DataFrame) -> DataFrame:
            require_columns(df, [*keep_cols, *nutrients])
            nutrient_cols = (
                column(name).cast("double").alias(name) for name in nutrients
            )
            return df.select(
                col("_metadata.file_path").alias(SOURCE_FILE),
                *map(column, keep_cols),
                *nutrient_cols,
            )

        return self._files.read_by_schema(project)


def parse_file_key(path: Column) -> list[Column]:
    """Extract data_year, country and file_id from a raw file path. Invalid numeric values become null."""
    pattern = r"/year[=_-]?([^/]*)/country[=_-]?([^/]*)/([^/]*)\.parquet$"
    return [
        regexp_extract(path, pattern, group).try_cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(
            zip(FILE_KEY, ("int", "string", "bigint")), start=1
        )
    ]


def stage_raw_files(
    foods_df: DataFrame, staging_path: str, batch_col: Column | None = None
) -> dict[int, list[str]]:
    """Stage one file per data_year, country and file_id in a new directory for `publish_raw_files`.

    Returns the staged paths grouped by `batch_col`, an integer column that must be constant within each file.
    """
    spark = foods_df.sparkSession
    partition_key = concat_ws(
        ",", lit(0) if batch_col is None else batch_col, *FILE_KEY
    )
    staged_df = foods_df.withColumn("_file", partition_key).drop(*FILE_KEY)
    writer = staged_df.repartition(get_shuffle_partitions(spark), "_file").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("_file").parquet(staging_path)
    paths_by_batch: dict[int, list[str]] = {}
    staging_dir = Location(spark, staging_path)
    for name in staging_dir.names():
        if name.startswith("_file="):
            paths_by_batch.setdefault(int(_parse_staged_key(name)[0]), []).append(
                f"{staging_dir.path}/{name}"
            )
    return dict(sorted(paths_by_batch.items()))


def publish_raw_files(
    spark: SparkSession, staged_paths: Sequence[str], root: str
) -> None:
    """Move each staged file to `year=<data_year>/country=<country>/<file_id>.parquet`, where it appears atomically."""

    def publish_file(path: str) -> None:
        _, year, country, file_id = _parse_staged_key(path)
        staged_dir = Location(spark, path)
        (part_file,) = (
            name for name in staged_dir.names() if name.endswith(".parquet")
        )
        (staged_dir / part_file).move_to(
            Location(spark, f"{root}/year={year}/country={country}/{file_id}.parquet")
        )

    with ThreadPoolExecutor(_FILE_MOVE_THREADS) as pool:
        list(pool.map(publish_file, staged_paths))


def export_raw_files(foods_df: DataFrame, root: str, staging_path: str) -> None:
    """Write foods in the raw zone layout. `staging_path` must be a new directory on the same file system as `root`."""
    for staged_paths in stage_raw_files(foods_df, staging_path).values():
        publish_raw_files(foods_df.sparkSession, staged_paths, root)


def _parse_staged_key(path: str) -> list[str]:
    return unquote(path.rpartition("_file=")[2]).split(",")
