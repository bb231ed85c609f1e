"""Streaming output tables with exactly-once semantics.

Plain appends use Spark's built-in Parquet sink. Jobs that need `foreachBatch` write a Parquet table partitioned
by `batch`. A batch retried after a restart overwrites its partition, and readers see only committed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from larder.sources.filesystem import Location
from larder.sources.parquet import escape_glob
from larder.sources.tables import create_local_df

BATCHES_PER_SNAPSHOT = 16


class _StreamTable:
    def __init__(self, table_dir: Location, schema: str):
        self._folder = table_dir
        self._schema = StructType.fromDDL(schema)

    def _scan(
        self, locations: Sequence[Location], schema: StructType, **options: str
    ) -> DataFrame:
        spark = self._folder.spark
        paths = [escape_glob(location.path) for location in locations]
        return (
            spark.read.options(**options).schema(schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], schema)
        )


class SinkTable(_StreamTable):
    """Table written by Spark's Parquet sink, which maintains its own compacted log of committed files."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.to(self._schema)
            .writeStream.format("parquet")
            .option("path", self._folder.path)
        )

    def read(self) -> DataFrame:
        return self._scan([self._folder] if self._folder.exists() else [], self._schema)


class _BatchTable(_StreamTable):
    """Writes each batch partition separately, so Spark marks it as committed even where renames are not atomic."""

    def _partition(self, batch_id: int) -> Location:
        return self._folder / f"batch={batch_id}"

    def _store(self, df: DataFrame, batch_id: int) -> None:
        df.to(self._schema).write.mode("overwrite").parquet(
            self._partition(batch_id).path
        )

    def _n_finished(self) -> int:
        """Count committed batches. Batches commit in order, so only the latest can be incomplete."""
        partition_names = (
            name for name in self._folder.names() if not name.startswith((".", "_"))
        )
        latest_batch_id = max(
            (int(name.removeprefix("batch=")) for name in partition_names), default=0
        )
        return latest_batch_id + self._partition(latest_batch_id).is_complete()

    def _with_batch(self, locations: Sequence[Location]) -> DataFrame:
        return self._scan(
            locations,
            StructType([*self._schema]).add("batch", "long"),
            basePath=self._folder.path,
        )


class AppendTable(_BatchTable):
    """Append-only table containing the rows of all committed batches."""

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self._store(batch, batch_id)

    def read(self) -> DataFrame:
        n_committed = self._n_finished()
        return (
            self._with_batch([self._folder] if n_committed else [])
            .filter(col("batch") < n_committed)
            .drop("batch")
        )


class UpsertTable(_BatchTable):
    """Table with the latest row per key, by batch ID. Every batch must be written and have at most one row per key.

    Every BATCHES_PER_SNAPSHOT batches, a full snapshot is written that includes unchanged keys. Reads therefore scan
    at most that many partitions, however long the stream has run. Older ones can be removed by a retention policy.
    """

    def __init__(self, table_dir: Location, schema: str, key: Sequence[str]):
        super().__init__(table_dir, schema)
        self._key = key

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            updates_df = batch.to(self._schema).withColumn("batch", lit(batch_id))
            batch = self._latest(self._versions(batch_id).unionByName(updates_df))
        self._store(batch, batch_id)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the current table, or the table as of the start of batch `before_batch`."""
        return self._latest(
            self._versions(self._n_finished() if before_batch is None else before_batch)
        )

    def _versions(self, end_batch_id: int) -> DataFrame:
        snapshot_batch_id = max(
            0, end_batch_id - end_batch_id % BATCHES_PER_SNAPSHOT - 1
        )
        return self._with_batch(
            [
                self._partition(batch_id)
                for batch_id in range(snapshot_batch_id, end_batch_id)
            ]
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        value_struct = struct(
            *(name for name in self._schema.names if name not in self._key)
        )
        latest_df = versions_df.groupBy(*self._key).agg(
            max_by(value_struct, "batch").alias("_values")
        )
        return latest_df.select(*self._key, "_values.*").select(self._schema.names)
