"""Column expressions for missing and non-finite values. Both null and NaN are treated as missing."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or hyphens."""
    return expr(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true where the column is null or NaN."""
    return expr(_is_missing_sql(df, name))


def is_complete(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return true where none of the columns is null or NaN. The null checks are pushed down to the Parquet scan."""
    return expr(
        " AND ".join(f"NOT {_is_missing_sql(df, name)}" for name in columns) or "true"
    )


def count_missing(df: DataFrame, columns: Iterable[str]) -> Column:
    """Count the missing values per row across the given columns."""
    return expr(
        " + ".join(f"int({_is_missing_sql(df, name)})" for name in columns) or "0"
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _is_missing_sql(df: DataFrame, name: str) -> str:
    if isinstance(df.schema[name].dataType, DoubleType | FloatType):
        return f"({quoted(name)} IS NULL OR isnan({quoted(name)}))"
    return f"({quoted(name)} IS NULL)"
