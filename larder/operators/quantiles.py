"""Distributed exact quantiles that never collect a whole column or a large group in a single task.

Spark's `percentile` keeps every distinct value of a group in one aggregation buffer. This module builds a histogram
instead: disjoint bins, each with a count, minimum and maximum. Cumulative counts identify the bins containing the
target ranks, and only those are split further, until each holds a single value. Every pass is a scan with a
map-side aggregate, so only counts are shuffled, and the result does not depend on row order.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from larder.functions.values import column, quoted
from larder.operators.joins import GROUP_ROWS, GroupSummary

# The first pass uses log-scale bins, which need no knowledge of the data. Later passes use equal-width sub-bins.
BINS_PER_OCTAVE = 32
GROUPED_BINS_PER_OCTAVE = 8
PARTS_PER_CELL = 2**15
# Bins with at most this many values are resolved by sorting their distinct values.
SORTABLE_CELL = 250_000
# Groups with at most this many rows are shuffled once and sorted. Only larger groups use histogram refinement.
SORTABLE_GROUP = 2_000_000
# `order_statistics` collects bins to the driver and raises if a single pass needs more than this many.
MAX_COLLECTED_CELLS = 5_000_000


@dataclass
class RankedValues:
    """The value count of a series and its values at selected zero-based ranks."""

    count: int = 0
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Interpolate linearly at position `probability * (count - 1)`. Return None for an empty series."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.at[math.floor(position)]
        upper = self.at[math.ceil(position)]
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (position - math.floor(position))
        )


class _Bin(NamedTuple):
    """A histogram bin of `size` values from `low` to `high`. `before` is the number of values below `low`."""

    before: int
    size: int
    low: float
    high: float

    def sql(self) -> str:
        before, size, low, high = (
            f"{value}{'L' if isinstance(value, int) else 'D'}" for value in self
        )
        return (
            f"struct({before} AS before, {size} AS size, {low} AS low, {high} AS high)"
        )


def column_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, RankedValues]:
    """Compute each column's exact order statistics for `RankedValues.quantile`, ignoring null and NaN."""

    def get_ranks(count: int) -> list[int]:
        return [
            fn(probability * (count - 1))
            for probability in probabilities
            for fn in (math.floor, math.ceil)
        ]

    stats = (
        order_statistics(
            unpivot_to_series(df, [quoted(name) for name in names]), get_ranks
        )
        if names
        else {}
    )
    return {name: stats.get(index, RankedValues()) for index, name in enumerate(names)}


def unpivot_to_series(
    df: DataFrame, values: Sequence[Column | str], by: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot to one row (`by`..., series, value) per non-missing value. `series` is the index into `values`."""
    exploded = posexplode(array(*values).cast("array<double>")).alias("series", "value")
    return df.select(*by, exploded).filter("value IS NOT NULL AND NOT isnan(value)")


def order_statistics(
    values: DataFrame,
    get_ranks: Callable[[int], Sequence[int]],
    rank_error: float = 0.0,
    cells_per_octave: int = BINS_PER_OCTAVE,
) -> dict[int, RankedValues]:
    """Find the values at ranks `get_ranks(count)` for a small number of series in a (series, value) table.

    With a positive `rank_error`, a result may rank up to `rank_error * count` below the requested rank. Use
    `group_quantiles` when the number of series grows with the data.
    """
    stats: dict[int, RankedValues] = {}
    target_ranks: dict[int, np.ndarray] = {}
    bins = _aggregate_bins(
        values, ["series", lit(0).alias("before")], _log_bin_index(cells_per_octave)
    )
    while True:
        unresolved = defaultdict(set)
        for (series, offset), (sizes, lows, highs) in _collect_bins(bins).items():
            ends = offset + np.cumsum(sizes)
            if series not in stats:
                stats[series] = RankedValues(int(ends[-1]))
                target_ranks[series] = np.unique(
                    np.asarray(get_ranks(stats[series].count), dtype=np.int64)
                )
            ranks = target_ranks[series][
                (target_ranks[series] >= offset) & (target_ranks[series] < ends[-1])
            ]
            for rank, bin_idx in zip(
                ranks.tolist(), np.searchsorted(ends, ranks, side="right")
            ):
                start = int(ends[bin_idx] - sizes[bin_idx])
                low = lows[bin_idx].item()
                high = highs[bin_idx].item()
                if (
                    low == high
                    or rank == start
                    or sizes[bin_idx] <= rank_error * stats[series].count
                ):
                    stats[series].at[rank] = low
                elif rank == ends[bin_idx] - 1:
                    stats[series].at[rank] = high
                else:
                    unresolved[series].add(_Bin(start, int(sizes[bin_idx]), low, high))
        if not unresolved:
            return stats
        bins = _split_selected_bins(values, unresolved)


def group_quantiles(
    df: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size.

    Returns one row (`by`..., series, group_rows, quantiles) per group and column that has values. `series` is the
    column's index in `names`, and `group_rows` is its count of non-missing values.
    """
    small, large = split_by_group_size(df, by)
    result = sort_based_quantiles(small, names, probabilities, by)
    return (
        result
        if large is None
        else result.unionByName(
            histogram_based_quantiles(large, names, probabilities, by)
        )
    )


def split_by_group_size(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of groups small enough to sort in one task and rows of larger groups (None if absent)."""
    group_sizes = df.groupBy(*map(quoted, by)).agg(F.count("*").alias(GROUP_ROWS))
    large_groups = GroupSummary(
        group_sizes.filter(col(GROUP_ROWS) > SORTABLE_GROUP), by
    )
    if not large_groups.figures["n_rows"]:
        return df, None
    return large_groups.join_onto(df, "left_anti"), large_groups.join_onto(
        df, "left_semi"
    )


def sort_based_quantiles(
    df: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Compute `group_quantiles` in one shuffle, for any number of groups of at most SORTABLE_GROUP rows."""
    keys = [quoted(key) for key in by]
    arrays_sql = ", ".join(
        f"sort_array(collect_list(nanvl(double({quoted(name)}), NULL)))"
        for name in names
    )
    grouped_df = df.groupBy(*keys).agg(expr(f"array({arrays_sql}) AS _lists"))
    series_df = grouped_df.selectExpr(
        *keys, "posexplode_outer(_lists) AS (series, _sorted)"
    )
    non_empty = series_df.withColumn(
        GROUP_ROWS, F.size("_sorted").cast("bigint")
    ).filter(f"{GROUP_ROWS} > 0")
    return non_empty.select(
        *keys,
        "series",
        GROUP_ROWS,
        _interpolate_quantiles(probabilities, "_sorted[int({})]".format),
    )


def histogram_based_quantiles(
    df: DataFrame,
    names: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Compute `group_quantiles` for groups of any size. Input rows are not shuffled if the bins can be broadcast."""
    group_cols = [f"_by_{index}" for index in range(len(by))]
    keys = [*group_cols, "series"]
    aliased_keys = [column(key).alias(alias) for key, alias in zip(by, group_cols)]
    values = unpivot_to_series(df, list(map(quoted, names)), aliased_keys)
    arrays_df = df.select(
        *aliased_keys, array(*map(quoted, names)).cast("array<double>").alias("_values")
    )
    positions = map(_position_sql, probabilities)
    contains_rank = " OR ".join(
        _contains_rank_sql(f"{fn}{pos}")
        for pos in positions
        for fn in ("floor", "ceil")
    )

    def filter_target_bins(bins: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        cumsum = f"sum(size) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY low ROWS UNBOUNDED PRECEDING)"
        return bins.withColumn("before", expr(f"before + {cumsum} - size")).filter(
            contains_rank
        )

    bins = _aggregate_bins(values, keys, _log_bin_index(GROUPED_BINS_PER_OCTAVE))
    bins = bins.withColumns(
        {GROUP_ROWS: F.sum("size").over(Window.partitionBy(*keys)), "before": lit(0)}
    )
    bins = filter_target_bins(bins, keys)
    bin_key = _sub_bin_key(SORTABLE_CELL, PARTS_PER_CELL)
    max_bin_size = math.inf
    while max_bin_size > SORTABLE_CELL:
        summary = GroupSummary(
            bins, group_cols, largest=expr("max(if(low < high, size, 0))")
        )
        max_bin_size = summary.figures["largest"]
        if not max_bin_size:
            bins = summary.table.repartition(*group_cols)
            break
        joined_df = summary.join_onto(arrays_df).withColumn(
            "value", expr("_values[series]")
        )
        in_range_df = joined_df.filter("value BETWEEN low AND high")
        # Each group has a bounded number of sub-bins, so all later steps can reuse one shuffle by group.
        sub_bins = _aggregate_bins(
            in_range_df, [*keys, GROUP_ROWS, "before"], bin_key
        ).repartition(*group_cols)
        bins = filter_target_bins(sub_bins, [*keys, "before"])

    quantiles = _interpolate_quantiles(
        probabilities, lambda rank: f"max(if({_contains_rank_sql(rank)}, low, NULL))"
    )
    return (
        bins.groupBy(*keys, GROUP_ROWS)
        .agg(quantiles)
        .withColumnsRenamed(dict(zip(group_cols, by)))
    )


def _log_bin_index(cells_per_octave: int) -> Column:
    """Return the log-scale bin index. A double's exponent is within +/-1100, so opposite signs never share a bin."""
    scale = cells_per_octave / math.log(2)
    offset = 1100 * cells_per_octave + 0.5
    return expr(
        f"floor(signum(value) * (ln(abs(double(value))) * {scale}D + {offset}D))"
    )


def _sub_bin_key(sort_threshold: int, n_sub_bins: int) -> Column:
    """Return the value itself for a small bin, or its equal-width sub-bin index for a large one."""
    return expr(
        f"if(size <= {sort_threshold}, value, floor(try_divide(value - low, high - low) * {n_sub_bins}))"
    )


def _aggregate_bins(
    values: DataFrame, keys: Sequence[Column | str], bin_key: Column
) -> DataFrame:
    agg_exprs = (
        expr("count(*) AS size"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
    )
    return values.groupBy(*keys, bin_key.alias("_cell")).agg(*agg_exprs).drop("_cell")


def _collect_bins(bins: DataFrame) -> dict[tuple[int, int], tuple[np.ndarray, ...]]:
    """Collect bin sizes and bounds to the driver, sorted by lower bound, for each series and parent bin."""
    table = bins.limit(MAX_COLLECTED_CELLS + 1).toArrow()
    if table.num_rows > MAX_COLLECTED_CELLS:
        raise ValueError("too many series to rank together; use group_quantiles")
    stat_cols = ("size", "low", "high")
    parents = table.sort_by("low").group_by(["series", "before"], use_threads=False)
    return {
        (parent["series"], parent["before"]): tuple(
            np.array(parent[f"{name}_list"]) for name in stat_cols
        )
        for parent in parents.aggregate(
            [(name, "list") for name in stat_cols]
        ).to_pylist()
    }


def _split_selected_bins(
    values: DataFrame, selected_bins: dict[int, set[_Bin]]
) -> DataFrame:
    """Split the selected bins of each series. There is at most one per target rank, so they are inlined as literals."""
    entries = (
        f"{series}L, array({', '.join(map(_Bin.sql, sorted(bins)))})"
        for series, bins in selected_bins.items()
    )
    exploded_df = values.selectExpr(
        "*", f"inline(try_element_at(map({', '.join(entries)}), series))"
    )
    max_sub_bins = max(
        2, MAX_COLLECTED_CELLS // (2 * sum(map(len, selected_bins.values())))
    )
    bin_key = _sub_bin_key(
        min(SORTABLE_CELL, max_sub_bins), min(PARTS_PER_CELL, max_sub_bins)
    )
    return _aggregate_bins(
        exploded_df.filter("value BETWEEN low AND high"), ["series", "before"], bin_key
    )


def _contains_rank_sql(rank: str) -> str:
    return f"(before <= {rank} AND {rank} < before + size)"


def _position_sql(probability: float) -> str:
    return f"({probability!r}D * ({GROUP_ROWS} - 1))"


def _interpolate_quantiles(
    probabilities: Sequence[float], value_sql: Callable[[str], str]
) -> Column:
    """Build the interpolated `quantiles` array. `value_sql` returns the SQL for the value at a given rank."""
    quantiles = []
    for position in map(_position_sql, probabilities):
        lower = value_sql(f"floor{position}")
        upper = value_sql(f"ceil{position}")
        interpolated = f"{lower} + ({upper} - {lower}) * ({position} - floor{position})"
        quantiles.append(f"if({lower} = {upper}, {lower}, {interpolated})")
    return expr(f"array({', '.join(quantiles)}) AS quantiles")
