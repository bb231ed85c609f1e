"""Replay stored tables through a streaming job in arrival order, for backfills or recovery tests.

Rows are split into a few deliveries. The job is restarted for each one and terminates after processing it, so every
delivery after the first resumes from the job's checkpoint.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from larder.sources.filesystem import Location
from larder.sources.raw_files import publish_raw_files, stage_raw_files
from larder.workspace import scratch_path

N_DELIVERIES = 3


class Feed(Protocol):
    def deliver(self, index: int) -> None: ...


class RowFeed:
    """Replays a DataFrame's rows into the input directory that `stream` reads from."""

    def __init__(self, df: DataFrame, arrival_col: str):
        feed_dir = Location(df.sparkSession, scratch_path(df.sparkSession, "feed"))
        self._staging = feed_dir / "staging"
        self._inbox = feed_dir / "inbox"
        self._inbox.make_folder()
        indexed_df = df.withColumn("_delivery", _delivery_index(df, arrival_col))
        indexed_df.write.partitionBy("_delivery").parquet(self._staging.path)
        reader = df.sparkSession.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self._inbox.path)

    def deliver(self, index: int) -> None:
        staged_dir = self._staging / f"_delivery={index}"
        if staged_dir.exists():
            staged_dir.move_to(self._inbox / f"delivery-{index}")


class RawFileFeed:
    """Replays food records as complete raw files in the year and country directories under `root`."""

    def __init__(self, foods_df: DataFrame, arrival_col: str = "delivered_at"):
        self._spark = foods_df.sparkSession
        self.root = scratch_path(self._spark, "raw-zone")
        staging_path = f"{scratch_path(self._spark, 'feed')}/staging"
        self._staged = stage_raw_files(
            foods_df, staging_path, _delivery_index(foods_df, arrival_col)
        )

    def deliver(self, index: int) -> None:
        publish_raw_files(self._spark, self._staged.get(index, []), self.root)


def replay(
    feeds: Sequence[Feed], start_queries: Callable[[], Sequence[StreamingQuery]]
) -> None:
    """Publish and process each delivery in order. The queries from `start_queries` must terminate on their own."""
    for index in range(N_DELIVERIES):
        for feed in feeds:
            feed.deliver(index)
        await_queries(start_queries())


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _delivery_index(df: DataFrame, arrival_col: str) -> Column:
    """Assign each row to one of N_DELIVERIES equal-width buckets by arrival time."""
    seconds = expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {arrival_col})")
    min_ts, max_ts = df.agg(F.min(seconds), F.max(seconds)).first()
    return (
        lit(0)
        if min_ts is None
        else floor((seconds - min_ts) * N_DELIVERIES / (max_ts - min_ts + 1))
    )
