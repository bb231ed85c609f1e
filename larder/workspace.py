"""Intermediate tables, kept in the folder that the cluster shares through `spark.checkpoint.dir`.

Lineage is cut by writing a table there, so losing an executor never loses an intermediate result.
"""

import re
import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larder.sources.filesystem import Location

# Narrow tables coalesce this many shuffle partitions into each file, but keep enough tasks to balance the load.
PARTITIONS_PER_NARROW_FILE = 16
NARROW_TASKS_PER_CORE = 10

_SINGLE_MACHINE_MASTER = re.compile(r"local(\[.*\])?")
_scoped_folders: ContextVar[list | None] = ContextVar("scoped_folders", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may only be left unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
            warnings.warn(
                f"{checkpoint_dir} is a local path; it must be mounted on every executor",
                stacklevel=1,
            )
        return checkpoint_dir
    if not _SINGLE_MACHINE_MASTER.fullmatch(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


class ScratchFolder(Location):
    """A uniquely named temporary folder, deleted by `discard` or when its `scratch_scope` or the application exits."""

    def __init__(self, spark: SparkSession, purpose: str, scoped: bool = True):
        super().__init__(
            spark, f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._fs.deleteOnExit(self._path)
        if scoped and (scope := _scoped_folders.get()) is not None:
            scope.append(self)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a `with` block or decorated function when it exits."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder and return its path."""
    return ScratchFolder(spark, purpose).path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and later passes benefit from column pruning."""
    path = f"{scratch_path(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame, purpose: str) -> DataFrame:
    """Coalesce and materialize shuffle output with only a few bytes per row, to avoid writing many small files."""
    spark = df.sparkSession
    n_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // PARTITIONS_PER_NARROW_FILE
    )
    n_tasks = NARROW_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return materialize(df.coalesce(max(n_files, n_tasks)), purpose)


@contextmanager
def materialized(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `df` for a `with` block and delete it on exit. Use for large tables that no later step reads."""
    folder = ScratchFolder(df.sparkSession, purpose, scoped=False)
    path = f"{folder.path}/rows"
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        folder.discard()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for a `with` block that runs several actions on it, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
