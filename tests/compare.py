"""Helpers for order-insensitive table comparison and for querying a data directory with DuckDB."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from larder.session import session_settings

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert the rows are equal as multisets. Doubles use a tolerance; null and NaN each equal only themselves."""
    left = sorted_rows(actual)
    right = sorted_rows(expected)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for found, wanted in zip(left, right):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"{found} instead of {wanted}"


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def measure_shuffle_bytes(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> int:
    """Return the total shuffle bytes written while building and executing a DataFrame."""

    def get_total_shuffle_write() -> int:
        sc = spark._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bytes_before = get_total_shuffle_write()
        build_df().write.format("noop").mode("overwrite").save()
        return get_total_shuffle_write() - bytes_before


def _sort_key(value) -> tuple:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return 0, value is None
    if isinstance(value, list | tuple | dict):
        return 1, repr(value)
    return 1, float(f"{value:.10g}") if isinstance(value, float) else value


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
