"""Outlier detection with Tukey's fences: values more than 1.5 interquartile ranges below Q1 or above Q3.

Missing values and values equal to a fence are never outliers. Non-finite fences are ignored.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    expr,
    lit,
    nanvl,
    percentile_approx,
    struct,
)

from larder.functions.values import column, finite_or_null, quoted
from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.operators.quantiles import (
    column_quantiles,
    histogram_based_quantiles,
    sort_based_quantiles,
    split_by_group_size,
)
from larder.schema import numeric_columns, require_columns
from larder.sources.tables import create_local_df

QUARTILES = (0.25, 0.75)
FENCE_FACTOR = 1.5
# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

_FENCE_SCHEMA = "feature string, n_values bigint, q1 double, q3 double, lower_fence double, upper_fence double"


@dataclass(frozen=True)
class Fence:
    """Quartiles and fences of one column. Undefined or non-finite statistics are None."""

    n_values: int
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(cls, n_values: int, q1: float | None, q3: float | None) -> "Fence":
        if not n_values:
            return cls(0)
        margin = FENCE_FACTOR * (q3 - q1)
        return cls(
            n_values,
            *(
                value if math.isfinite(value) else None
                for value in (q1, q3, q1 - margin, q3 + margin)
            ),
        )


Fences = Mapping[str, Fence]


def exact_fences(df: DataFrame, names: Sequence[str]) -> Fences:
    """Compute fences from each column's exact quartiles."""
    require_columns(df, names)
    return {
        name: Fence.around(ranked.count, *map(ranked.quantile, QUARTILES))
        for name, ranked in column_quantiles(df, names, QUARTILES).items()
    }


def estimated_fences(df: DataFrame, names: Sequence[str]) -> Fences:
    """Compute fences from approximate quartiles in a single scan."""
    require_columns(df, names)
    values = [nanvl(column(name).cast("double"), lit(None)) for name in names]
    stats = df.agg(
        *(
            struct(F.count(value), percentile_approx(value, QUARTILES, SKETCH_ACCURACY))
            for value in values
        )
    ).first()
    return {
        name: Fence.around(count, *(quartiles or (None, None)))
        for name, (count, quartiles) in zip(names, stats)
    }


def fences_table(spark: SparkSession, fences: Fences) -> DataFrame:
    """Return one row (feature, n_values, q1, q3, lower_fence, upper_fence) per column."""
    return create_local_df(
        spark,
        [(name, *astuple(fence)) for name, fence in fences.items()],
        _FENCE_SCHEMA,
    )


def is_outlier(fences: Fences) -> Column:
    """Return true if any column is strictly outside its fences; never null. Fences are inlined as literals."""
    conditions = []
    for name, fence in fences.items():
        value = quoted(name)
        bounds = [("<", fence.lower), (">", fence.upper)]
        out_of_bounds = " OR ".join(
            f"{value} {op} {bound!r}D" for op, bound in bounds if bound is not None
        )
        if out_of_bounds:
            conditions.append(
                f"({value} IS NOT NULL AND NOT isnan({value}) AND ({out_of_bounds}))"
            )
    return expr(" OR ".join(conditions) or "false")


def fence_report(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the `fences_table` of the exact fences, with each column's outlier count in `n_outside`."""
    fences = exact_fences(df, names)
    counts_df = df.agg(
        *(
            count_if(is_outlier({name: fence})).alias(name)
            for name, fence in fences.items()
        )
    )
    counts_df = counts_df.unpivot(
        [], [column(name) for name in names], "feature", "n_outside"
    )
    return fences_table(df.sparkSession, fences).join(counts_df, "feature")


def group_fences(
    quartiles: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute one row of fences per group from the output of `group_quantiles` at QUARTILES.

    `lower_fences` and `upper_fences` follow the order of `names`; `n_flat` counts columns with equal quartiles.
    """
    q1, q3 = "quantiles[0]", "quantiles[1]"
    margin = f"{FENCE_FACTOR}D * ({q3} - {q1})"
    column_fences = quartiles.withColumns(
        {
            "_lower": finite_or_null(expr(f"{q1} - {margin}")),
            "_upper": finite_or_null(expr(f"{q3} + {margin}")),
        }
    )

    def collect_fences(fence_col: str) -> Column:
        return array(
            *(
                expr(f"max(if(series = {index}, {fence_col}, NULL))")
                for index in range(len(names))
            )
        )

    return column_fences.groupBy(*map(quoted, by)).agg(
        F.max(GROUP_ROWS).alias(GROUP_ROWS),
        collect_fences("_lower").alias("lower_fences"),
        collect_fences("_upper").alias("upper_fences"),
        expr(f"int(count_if({q3} - {q1} = 0)) AS n_flat"),
    )


def flag_group_outliers(
    df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Append `is_group_outlier`, based on per-group fences, and the group's `n_flat`.

    Small groups are shuffled once and co-partitioned with their fences for the join. Very large groups skip this
    repartition.
    """
    require_columns(df, [*names, *by])
    conditions = (
        f"(NOT isnan({value}) AND ({value} < lower_fences[{index}] OR {value} > upper_fences[{index}]))"
        for index, value in enumerate(map(quoted, names))
    )
    small_df, large_df = split_by_group_size(df, by)
    shuffled_df = small_df.withColumn("_group", struct(*map(quoted, by))).repartition(
        "_group"
    )
    fences = group_fences(
        sort_based_quantiles(shuffled_df, names, QUARTILES, ["_group", *by]),
        names,
        ["_group", *by],
    )
    joined_df = shuffled_df.join(
        fences.drop(*by).hint("shuffle_hash"), "_group", "left"
    ).drop("_group")
    if large_df is not None:
        fences = group_fences(
            histogram_based_quantiles(large_df, names, QUARTILES, by), names, by
        )
        joined_df = joined_df.unionByName(
            GroupSummary(fences, by).join_onto(large_df, "left")
        )
    flagged_df = joined_df.withColumn(
        "is_group_outlier", expr(f"coalesce({' OR '.join(conditions)}, false)")
    )
    return flagged_df.drop(GROUP_ROWS, "lower_fences", "upper_fences")


def remove_outliers(
    df: DataFrame, names: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with an outlier in any of the named columns (default: all numeric columns not in `by`).

    All fences are computed on the unfiltered input, either globally or per group of `by`.
    """
    names = numeric_columns(df, exclude=by) if names is None else names
    if not names:
        return df
    if not by:
        return df.filter(~is_outlier(exact_fences(df, names)))
    return (
        flag_group_outliers(df, names, by)
        .filter("NOT is_group_outlier")
        .drop("is_group_outlier", "n_flat")
    )
