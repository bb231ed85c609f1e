import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from larder.operators import joins, quantiles
from larder.operators.joins import GroupSummary, with_group_aggregates
from larder.operators.outliers import remove_outliers
from larder.operators.quantiles import (
    column_quantiles,
    group_quantiles,
    order_statistics,
)
from larder.sources.tables import create_local_df
from tests.builders import INF, NAN, physical_plan
from tests.compare import measure_shuffle_bytes, sorted_rows

PROBABILITIES = (0.0, 0.25, 0.5, 0.95, 1.0)


def edge_case_columns() -> dict[str, list[float]]:
    rng = random.Random(1)
    return {
        "signed": [rng.gauss(0, 5) for _ in range(400)],
        "crowded": [1e9 + rng.random() ** 8 for _ in range(400)],
        "vast": [
            rng.choice([-1, 1]) * 10.0 ** rng.randrange(-320, 300) for _ in range(400)
        ],
        "repeated": [
            rng.choice([0.0, -0.0, 1.0, math.nextafter(1.0, 2)]) for _ in range(400)
        ],
    }


@pytest.fixture
def tiny_cells(monkeypatch):
    """Lower the thresholds so small inputs trigger the iterative refinement used for large inputs."""
    monkeypatch.setattr(quantiles, "SORTABLE_CELL", 20)
    monkeypatch.setattr(quantiles, "PARTS_PER_CELL", 64)
    monkeypatch.setattr(quantiles, "SORTABLE_GROUP", 1)


def test_column_quantiles_are_exact(spark, tiny_cells):
    columns = edge_case_columns()
    rows = [*zip(*columns.values()), (None,) * 4, (NAN,) * 4]
    df = create_local_df(spark, rows, ", ".join(f"{name} double" for name in columns))
    for name, stats in column_quantiles(df, list(columns), PROBABILITIES).items():
        assert stats.count == 400
        assert all(
            value == sorted(columns[name])[rank] for rank, value in stats.at.items()
        )
        assert [stats.quantile(p) for p in PROBABILITIES] == pytest.approx(
            np.quantile(columns[name], PROBABILITIES)
        )


def test_quantiles_include_infinities_and_are_none_for_all_null_column(spark):
    df = create_local_df(
        spark,
        [(value, None) for value in (-INF, 1.0, 2.0, INF, INF)],
        "x double, empty double",
    )
    result = column_quantiles(df, ["x", "empty"], PROBABILITIES)
    assert [result["x"].quantile(p) for p in PROBABILITIES] == [
        -INF,
        1.0,
        2.0,
        INF,
        INF,
    ]
    assert result["empty"].quantile(0.5) is None


def test_order_statistics_preserve_64_bit_integer_precision(spark, tiny_cells):
    values = [sign * (2**63 - 1 - offset) for offset in range(100) for sign in (1, -1)]
    df = create_local_df(
        spark, [(0, value) for value in values], "series int, value bigint"
    )
    assert order_statistics(df, lambda count: [37, 150])[0].at == {
        rank: sorted(values)[rank] for rank in (37, 150)
    }


def test_order_statistics_reject_too_many_series(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_CELLS", 10)
    with pytest.raises(ValueError, match="too many series"):
        order_statistics(
            spark.range(50).selectExpr("id AS series", "id AS value"), lambda count: [0]
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_group_quantiles_are_exact(spark, tiny_cells, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    groups = edge_case_columns() | {None: [3.0, 4.0], "": [7.0]}
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("gaps", NAN),
        ("signed", None),
    ]
    df = create_local_df(spark, rows, "value string, x double")
    result = group_quantiles(df, ["x"], PROBABILITIES, ["value"]).collect()
    assert {row.value: row.group_rows for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        assert row.quantiles == pytest.approx(
            np.quantile(groups[row.value], PROBABILITIES), rel=1e-14, abs=0
        )


def test_outlier_removal_is_identical_with_sorting_and_iterative_refinement(
    spark, monkeypatch
):
    groups = edge_case_columns() | {
        None: [1.0, 2.0, 3.0, 4.0, 99.0, NAN, None],
        "wild": [-INF, 1.0, 2.0, INF, INF, 1e9],
    }
    df = create_local_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    results = []
    for sort_threshold in (1000, 100, 0):
        monkeypatch.setattr(quantiles, "SORTABLE_GROUP", sort_threshold)
        results.append(
            repr(
                sorted_rows(remove_outliers(df, by=["key"]).selectExpr("key", "x + 0"))
            )
        )
    assert results[0] == results[1] == results[2] and "99.0)" not in results[0]


def test_many_small_groups_are_shuffled_once_with_broadcast_disabled(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    source_df = spark.range(100_000).selectExpr(
        "id % 5000 AS file", "randn(1) AS x", "randn(2) AS y"
    )
    source_df.write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    single_shuffle_bytes = measure_shuffle_bytes(spark, lambda: df.repartition("file"))
    assert (
        measure_shuffle_bytes(spark, lambda: remove_outliers(df, by=["file"]))
        < 1.5 * single_shuffle_bytes
    )


def test_skewed_key_is_salted_when_summary_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10_000)
    df = spark.range(0, 600_000, 1, 16).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "xxhash64(id) AS load"
    )
    joined_df = GroupSummary(
        df.groupBy("key").agg(F.count("*").alias("group_rows")), ["key"]
    ).join_onto(df)
    assert "SortMergeJoin" in physical_plan(joined_df)
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(expr("count_if(key IS NULL) AS n"), F.max("load"))
        .collect()
    )
    assert sum(row.n for row in partition_stats) == 200_000
    assert max(row.n for row in partition_stats) < 150_000


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_null_join_key_matches_only_if_summary_has_null_group(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = create_local_df(
        spark, [(0, 1), (0, 2), (None, 4), (None, 8)], "key long, x long"
    )
    totals_df = with_group_aggregates(df, "key", F.sum("x").alias("total"))
    assert sorted(totals_df.select("x", "total").collect()) == [
        (1, 3),
        (2, 3),
        (4, 12),
        (8, 12),
    ]
    non_null_summary = GroupSummary(
        create_local_df(spark, [(0, 2)], "key long, group_rows long"), ["key"]
    )
    sizes_df = non_null_summary.join_onto(df, "left").select("x", "group_rows")
    assert sorted(sizes_df.collect()) == [(1, 2), (2, 2), (4, None), (8, None)]
