"""Readers for Parquet files, directories and object store datasets, with support for mismatched schemas."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    lit,
    md5,
    regexp_count,
    regexp_replace,
)

from larder.functions.values import all_of
from larder.session import ship_library
from larder.sources.filesystem import Location

DEFAULT_REGION = "us-east-1"

_NO_DATA_ERRORS = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}
_SCHEMA_CONFLICT_PREFIX = "CANNOT_MERGE_"


@dataclass(frozen=True)
class ObjectStore:
    """Identifies and resolves object store paths: S3 URIs and paths that start with the configured bucket."""

    bucket: str | None = None
    region: str = DEFAULT_REGION

    def holds(self, path: str) -> bool:
        return self.uri(path).startswith("s3a://")

    def uri(self, path: str) -> str:
        """Convert an object store path to the `s3a://` URI Hadoop expects. Other paths are returned unchanged."""
        if path.startswith("s3://"):
            return f"s3a://{path.removeprefix('s3://')}"
        if self.bucket and path.split("/")[0] == self.bucket:
            return f"s3a://{path}"
        return path

    def resolve(self, spark: SparkSession, *paths: str) -> list[str]:
        """Return the `uri` of each path and set its bucket's region in the Hadoop configuration.

        Hadoop caches the first connection to each bucket, so jobs must call this before any other access.
        """
        uris = [self.uri(path) for path in paths]
        for bucket in {uri.split("/")[2] for uri in uris if self.holds(uri)}:
            spark._jsc.hadoopConfiguration().set(
                f"fs.s3a.bucket.{bucket}.endpoint.region", self.region
            )
        return uris


def load_parquet(
    spark: SparkSession, path: str, store: ObjectStore = ObjectStore()
) -> DataFrame:
    """Load one file, the `*.parquet` files directly in a directory, or a whole dataset in the object store.

    Files in a directory are unioned by column name: missing columns become null, and integers widen to doubles.
    Raises `FileNotFoundError` if there is nothing to load.
    """
    if store.holds(path) or Location(spark, path).is_file():
        return load_dataset(spark, path, store)
    return ParquetFiles(spark, path).read()


def load_table(
    spark: SparkSession, path: str, store: ObjectStore = ObjectStore()
) -> DataFrame:
    """Like `load_parquet`, but read all partitions of a directory with Hive-style (`name=value`) partitioning."""
    (uri,) = store.resolve(spark, path)
    is_partitioned = Location(spark, f"{escape_glob(uri)}/*=*/*").has_match()
    return (
        load_dataset(spark, uri, store)
        if is_partitioned
        else load_parquet(spark, uri, store)
    )


def load_dataset(
    spark: SparkSession, address: str, store: ObjectStore = ObjectStore()
) -> DataFrame:
    """Load a file or a partitioned dataset; partition directories such as `year=2021` become columns."""
    return _load(
        spark.read.format("parquet"), escape_glob(*store.resolve(spark, address))
    )


class ParquetFiles:
    """Reader for the `*.parquet` files directly in `root`, or directly in its subdirectories matching `subdir_glob`.

    Spark lists the files, and their footers are read on the executors. Raises `FileNotFoundError` if there are none.
    """

    def __init__(self, spark: SparkSession, root: str, subdir_glob: str = ""):
        self._spark = spark
        self._glob = f"{escape_glob(Location(spark, root).uri).rstrip('/')}/{subdir_glob}".rstrip(
            "/"
        )
        scheme_pattern = r"^[\w+.-]+:/*"
        path_depth = regexp_count(
            regexp_replace("_metadata.file_path", scheme_pattern, ""), lit("/")
        )
        self._is_direct = (
            path_depth == re.sub(scheme_pattern, "", self._glob).count("/") + 1
        )
        files_df = self._scan(spark.read.format("binaryFile"))
        self._files = files_df.filter(self._is_direct).select(
            "path", col("_metadata.file_path").alias("uri")
        )
        self.count, self._n_nested = files_df.agg(
            count_if(self._is_direct), count_if(~self._is_direct)
        ).first()
        if not self.count:
            raise FileNotFoundError(f"no Parquet file in {self._glob}")

    def read(self) -> DataFrame:
        """Read all files into one DataFrame, merging their schemas."""
        try:
            if not self._n_nested:
                return self._scan(
                    self._spark.read.format("parquet").option("mergeSchema", True)
                )
        except (Py4JJavaError, PySparkException) as error:
            if _SCHEMA_CONFLICT_PREFIX not in str(error):
                raise
        return self.read_by_schema()

    def read_by_schema(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Scan once per distinct file schema, apply `transform` to each scan and union the results by column name.

        Only files whose schema differs from the most common one are listed individually.
        """
        schemas_df = self._footers.groupBy("kind").agg(
            count("*").alias("n"), F.min("path").alias("example")
        )
        largest_group, *other_groups = sorted(
            schemas_df.collect(), key=lambda group: (-group.n, group.example)
        )
        file_path, file_filters = col("_metadata.file_path"), {}
        if other_groups:
            uris_df = (
                self._footers.filter(col("kind") != largest_group.kind)
                .groupBy("kind")
                .agg(collect_list("uri"))
            )
            file_filters = {
                schema_hash: file_path.isin(uris)
                for schema_hash, uris in uris_df.collect()
            }

        def read_group(group: Row) -> DataFrame:
            sample_df = self._spark.read.parquet(escape_glob(group.example))
            reader = self._spark.read.format("parquet").schema(sample_df.schema)
            predicates = [
                in_group if schema_hash == group.kind else ~in_group
                for schema_hash, in_group in file_filters.items()
            ]
            return transform(
                self._scan(reader).filter(all_of([self._is_direct, *predicates]))
            )

        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            map(read_group, [largest_group, *other_groups]),
        )

    @cached_property
    def _footers(self) -> DataFrame:
        ship_library(self._spark)
        return self._files.withColumn(
            "kind", md5(arrow_udf(_read_schemas, "binary")("uri"))
        )

    def _scan(self, reader: DataFrameReader) -> DataFrame:
        return _load(
            reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet"),
            self._glob,
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _load(reader: DataFrameReader, glob: str) -> DataFrame:
    try:
        return reader.load(glob)
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_ERRORS:
            raise FileNotFoundError(f"no Parquet data at {glob}") from error
        raise


def _read_schemas(uris: pa.Array) -> pa.Array:
    schemas = []
    for uri in uris.to_pylist():
        filesystem, path = pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        schemas.append(
            pq.read_schema(path, filesystem=filesystem)
            .remove_metadata()
            .serialize()
            .to_pybytes()
        )
    return pa.array(schemas, pa.binary())
