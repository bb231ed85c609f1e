"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.sources.tables import create_local_df

# Column names that the operators use internally.
CLASHING_NAMES = "row key digest count size block bucket part offset ids score lang_pred rank sieve_word host set a.b"


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    extra_cols = [lit(name).alias(name) for name in CLASHING_NAMES.split()]
    return create_local_df(spark, rows, schema).select("*", *extra_cols).repartition(3)


def random_words(
    rng: random.Random, count: int, letters: str = "abcdefgh"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(rng: random.Random, count: int, letters: str = "abcdefgh") -> str:
    return " ".join(random_words(rng, count, letters))


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
