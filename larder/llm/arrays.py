"""Convert ragged arrays between Arrow and NumPy within a task, without creating a Python object per element."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.session import ship_library

ARROW_BATCH_BYTES = 2**22
SLICE_BYTES = 2**21
SLICE_ROWS = 4096

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIX_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents, each task would use several times 64 MiB off-heap.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator], Iterator[list]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields lists of Arrow or NumPy columns in `schema` order."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column_name: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly at row boundaries into slices with about `target_bytes` of data in `column_name`."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column_name]).fill_null(0).to_numpy()
        )
        target_offsets = np.linspace(
            0, offsets[-1], round(offsets[-1] / target_bytes), endpoint=False
        )
        boundaries = np.union1d(
            np.searchsorted(offsets, target_offsets),
            [*range(0, len(batch), SLICE_ROWS), len(batch)],
        )
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def unpack_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary array into a flat array of `dtype` values and the row offsets into it."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat `values` and row `offsets`. Inverse of `unpack_binary_array`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, so each output bit depends on every input bit."""
    values = (values ^ (values >> 31)) * _MIX_FACTOR
    values = (values ^ (values >> 29)) * _MIX_FACTOR
    return values ^ (values >> 32)
