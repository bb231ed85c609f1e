"""Shared streaming job setup: checkpoint and table locations, default settings and query startup."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.session import session_settings, get_shuffle_partitions
from larder.sources.filesystem import Location

# Session settings override these defaults. State grows with the number of requests or products, so it is stored
# in RocksDB rather than on the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# On a mounted file system a plain rename is atomic and avoids the default manager's per-file subprocess.
MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def count_rows_dropped_by_watermark(queries: Sequence[StreamingQuery]) -> int:
    """Count the late rows dropped in the queries' recent batches. Queries without a watermark drop none."""
    progress = (batch for query in queries for batch in query.recentProgress)
    return sum(
        operator.numRowsDroppedByWatermark
        for batch in progress
        for operator in batch.stateOperators
    )


class StreamJob:
    """Base streaming job. Checkpoints and tables are stored in `job_dir`; restarting with the same directory resumes.

    With a trigger `interval` such as "1 minute", queries run until stopped. Without one, they process all available
    data and terminate, which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, job_dir: str, interval: str | None = None):
        self.spark = spark
        self.folder = Location(spark, job_dir)
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        defaults = STREAM_DEFAULTS | (
            MOUNTED_FOLDER_DEFAULTS if self.folder.uri.startswith("file:") else {}
        )
        settings = {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            get_shuffle_partitions(self.spark)
        )
        with session_settings(self.spark, settings):
            checkpoint_path = f"{self.folder.path}/checkpoints/{name}"
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**self._trigger)
                .start()
            )

    def _each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        return self._start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def _fixed(self, name: str, compute: Callable[[], dict]) -> dict:
        """Return a JSON document that is computed and saved on the job's first run and reused on restarts."""
        json_file = self.folder / f"{name}.json"
        if not json_file.exists():
            json_file.create_json(compute())
        return json_file.read_json()
