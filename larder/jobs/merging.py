"""Jobs that clean each raw file independently and merge the results into a feature table."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, xxhash64
from pyspark.sql.types import StructType

from larder.jobs.results import JobResult, report
from larder.models.scoring import Predictor
from larder.operators.cleaning import clean_by_file, encode_labels
from larder.schema import FEATURES, FILE_KEY, LABEL, MERGED_SCHEMA, NUTRIENTS
from larder.sources.filesystem import Location
from larder.sources.parquet import ObjectStore, escape_glob
from larder.sources.raw_files import SOURCE_FILE, RawFiles, parse_file_key
from larder.sources.sinks import (
    replace_partitions,
    require_non_overlapping_paths,
    write_table,
)
from larder.sources.tables import create_local_df
from larder.workspace import materialize, scratch_scope

PARTITION_COLUMNS = ("data_year", "country")


@scratch_scope()
def merge_partitions(
    spark: SparkSession,
    root: str,
    output_path: str,
    keep: Sequence[str] = (),
    nutrients: Sequence[str] = NUTRIENTS,
    store: ObjectStore = ObjectStore(),
) -> JobResult:
    """Clean the `year*/country*/*.parquet` files using per-file outlier bounds and write one feature table.

    All files are read in one scan and identified by path, so a large file is still split across multiple tasks.
    """
    root, output_path = store.resolve(spark, root, output_path)
    require_non_overlapping_paths(Location(spark, root), Location(spark, output_path))
    files = RawFiles(spark, root)
    foods = files.read(nutrients, keep).withColumn(SOURCE_FILE, xxhash64(SOURCE_FILE))
    merged_df = write_table(
        clean_by_file(foods, [SOURCE_FILE], keep, nutrients).drop(SOURCE_FILE),
        output_path,
    )
    return report(
        "merge_partitions", merged_df, files=len(files), merged=merged_df.count()
    )


@scratch_scope()
def merge_labelled(
    foods: DataFrame,
    output_path: str,
    keep: Sequence[str] = ("product_id",),
    nutrients: Sequence[str] = NUTRIENTS,
    label: str = LABEL,
) -> DataFrame:
    """Clean each source file, encode the labels and write a training table partitioned by year and country."""
    merged_df = clean_by_file(foods, FILE_KEY, [*keep, label], nutrients).drop(
        "file_id"
    )
    return write_table(encode_labels(merged_df, label), output_path, PARTITION_COLUMNS)


def merge_labelled_files(
    spark: SparkSession,
    root: str,
    output_path: str,
    keep: Sequence[str] = ("product_id",),
    nutrients: Sequence[str] = NUTRIENTS,
    label: str = LABEL,
    store: ObjectStore = ObjectStore(),
) -> DataFrame:
    """Run `merge_labelled` on the `year*/country*/*.parquet` files under `root`."""
    root, output_path = store.resolve(spark, root, output_path)
    require_non_overlapping_paths(Location(spark, root), Location(spark, output_path))
    year, country, _ = parse_file_key(col(SOURCE_FILE))
    foods = RawFiles(spark, root).read(nutrients, [*keep, label])
    keyed_df = foods.select("*", year, country, xxhash64(SOURCE_FILE).alias("file_id"))
    return merge_labelled(keyed_df, output_path, keep, nutrients, label)


@scratch_scope()
def merge_and_score(
    foods: DataFrame, predictor: Predictor, output_path: str
) -> DataFrame:
    """Clean each source file, score the rows and write the result partitioned by year and country."""
    return write_table(
        predictor.transform(clean_by_file(foods, keep=["product_id"])),
        output_path,
        PARTITION_COLUMNS,
    )


class MergedTable:
    """A merged table that supports upserts by source file.

    Each source file has its own partition, so an upsert rewrites only the incoming files' partitions without reading
    existing rows. Upserts are therefore idempotent and safe to retry after an interruption. The table is plain
    Parquet: if cleaning drops all of a file's rows, its partition is overwritten with an empty one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @scratch_scope()
    def upsert(self, foods: DataFrame) -> None:
        """Insert or replace the partition for each source file in `foods`, which must contain all of that file's rows."""
        cleaned_df = clean_by_file(foods, keep=["product_id"]).to(
            StructType.fromDDL(MERGED_SCHEMA)
        )
        if Location(self._spark, self._path).exists():
            cleaned_df = materialize(cleaned_df, "cleaned-files")
            empty_files_df = (
                foods.select(*FILE_KEY)
                .distinct()
                .join(cleaned_df, list(FILE_KEY), "left_anti")
            )
            self._empty(materialize(empty_files_df, "emptied-files"))
        replace_partitions(cleaned_df, self._path, FILE_KEY)

    def read(self) -> DataFrame:
        df = self._spark.read.schema(MERGED_SCHEMA).parquet(escape_glob(self._path))
        return df.select(*FILE_KEY, "product_id", *FEATURES)

    def _empty(self, files_df: DataFrame) -> None:
        if files_df.isEmpty():
            return
        existing_df = self.read().withColumn(
            "folder", regexp_replace("_metadata.file_path", "/[^/]*$", "")
        )
        empty_df = create_local_df(self._spark, [], MERGED_SCHEMA).drop(*FILE_KEY)
        for (partition_dir,) in (
            existing_df.join(files_df, list(FILE_KEY), "left_semi")
            .select("folder")
            .distinct()
            .toLocalIterator()
        ):
            write_table(empty_df, unquote(partition_dir))
