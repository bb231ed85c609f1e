"""Durable checkpoints for pipeline stages, so that an interrupted run resumes after its last completed stage."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.sources.filesystem import Location
from larder.sources.parquet import escape_glob


class StageStore:
    """Checkpoints of the completed stages for one input, stored under `work_dir`.

    The input is fingerprinted by file names, sizes and modification times, so a changed corpus is recomputed.
    Changes to stage logic are not detected and need a new `work_dir`. Each stage attempt writes to its own directory:
    nothing is overwritten or deleted, and incomplete attempts are never read.
    """

    def __init__(self, spark: SparkSession, work_dir: str, input_path: str):
        self._folder = (
            Location(spark, work_dir) / f"input-{_fingerprint(spark, input_path)}"
        )

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed result, calling `compute` only if no earlier attempt has completed."""
        stage_dir = self._folder / stage
        checkpoint = next(
            (
                stage_dir / name
                for name in stage_dir.names()
                if (stage_dir / name).is_complete()
            ),
            None,
        )
        if checkpoint is None:
            checkpoint = stage_dir / f"attempt-{uuid.uuid4().hex}"
            compute().write.parquet(checkpoint.path)
        return self._folder.spark.read.parquet(escape_glob(checkpoint.path))


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the listing of a file or directory without opening any files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
