"""Helpers for creating Spark sessions and configuring existing ones to run this library."""

import io
import threading
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from larder.workspace import ScratchFolder

_PACKAGE = "larder"
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def job_session() -> SparkSession:
    """Get or create a job's session. Its master, resources and shuffle partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(_PACKAGE)
        .config(map=_SESSION_SETTINGS)
        .getOrCreate()
    )


def local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(_PACKAGE)
    return builder.config(
        map={**_SESSION_SETTINGS, **_SMALL_DATA_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles Spark will not coalesce: the session setting, or default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers without installing it on the executors."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_to:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        zip_location = (
            ScratchFolder(spark, "library", scoped=False)
            / f"{_PACKAGE}-{sc.applicationId}.zip"
        )
        zip_location.create(buffer.getvalue())
        sc.addPyFile(zip_location.uri)
        _shipped_to.add(sc)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
