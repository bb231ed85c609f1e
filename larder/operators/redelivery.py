"""Remove the exact duplicates that log shippers redeliver, in both batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from larder.operators.sieve import KeyBloomFilter
from larder.session import ship_library

# Watermarks need a time-zone-aware timestamp. Building it from the epoch offset avoids any session time zone effect.
_EVENT_TIME_SQL = "timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', logged_at)) AS _shipped"


def deduplicate_by_request_id(
    df: DataFrame,
    names: Sequence[str],
    watermark_delay: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Return one row per `request_id`, with the named columns.

    Batch input is fully shuffled unless `in_place` is set. In that case IDs are counted eagerly and only possible
    duplicates are shuffled. This suits wide rows in a materialized table, which is cheap to scan several times.

    Streaming input keeps every ID in state unless `watermark_delay` bounds how late rows arrive by `logged_at`. A
    duplicate has the original's `logged_at`, so it is either still in state or behind the watermark. An original that
    exceeds the delay is also dropped; `streaming.job.count_rows_dropped_by_watermark` counts both kinds of late row.
    """
    output_cols = dict.fromkeys(["request_id", *names])
    if not df.isStreaming:
        df = df.selectExpr(*output_cols)
        return _deduplicate_in_place(df) if in_place else df.distinct()
    df = df.selectExpr(*output_cols, *([_EVENT_TIME_SQL] if watermark_delay else []))
    # Unlike batch, streaming deduplication has no map-side step to reduce a burst of duplicates before the shuffle.
    ship_library(df.sparkSession)
    df = df.mapInArrow(_deduplicate_within_batches, df.schema)
    if not watermark_delay:
        return df.dropDuplicates(["request_id"])
    return (
        df.withWatermark("_shipped", watermark_delay)
        .dropDuplicates(["request_id", "_shipped"])
        .drop("_shipped")
    )


def _deduplicate_in_place(df: DataFrame) -> DataFrame:
    key_hash = xxhash64("request_id")
    duplicate_ids = df.groupBy("request_id").count().filter("count > 1")
    flagged_df = KeyBloomFilter(duplicate_ids, key_hash).mark(df, key_hash, "_suspect")
    deduplicated_df = flagged_df.filter("_suspect").drop("_suspect").distinct()
    return flagged_df.filter("NOT _suspect").drop("_suspect").union(deduplicated_df)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(
                batch["request_id"].to_numpy(zero_copy_only=False), return_index=True
            )[1]
        )
