"""Seeded samples, splits, folds and shuffles of exact sizes.

Each row gets a *random key*: a 64-bit hash of the seed, the row's content and its index among duplicate rows. The keys
are therefore deterministic however the rows are ordered, partitioned or recomputed. An exact size needs only the key at
one rank, which is found by counting rather than by sorting the table.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType

from larder.functions.values import column, quoted
from larder.operators.quantiles import order_statistics
from larder.operators.sieve import KeyBloomFilter
from larder.workspace import materialize

RANDOM_KEY = "_draw"
DEFAULT_SEED = 42
DEFAULT_TEST_SIZE = 0.2
DEFAULT_FOLDS = 3

# The first copies of a row are indexed in the partition that counted them. The rest are repartitioned in chunks.
FIRST_COPIES = 32
COPIES_PER_RUN = 100_000
# Rows are numbered within ranges of random keys that share this many leading bits.
POSITION_RANGE_BITS = 14

_KEY = ("_content_high", "_content_low")


def with_random_key(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Append a uniform random key to every row, independent for each copy of a duplicate row.

    Duplicates are counted on a 128-bit content hash by a map-side aggregate, and then exploded again, so even a row
    that makes up much of the table is shuffled only once per input partition.
    """
    keyed = _explode_with_random_keys(
        _count_duplicates(df.withColumns(_content_key(df))), seed
    )
    return keyed.select(*map(column, df.columns), RANDOM_KEY)


def sample_exact(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly `fraction * n` rows, rounded half to even, without replacement.

    Sampling runs on content hashes alone. Full rows are then shuffled only if they are candidates for the sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    if fraction == 1:
        return df
    n_rows = df.count()
    size = round(fraction * n_rows)
    if size == 0:
        return df.limit(0)
    hashed = df.withColumns(_content_key(df))
    sampled_keys, threshold = _bottom_k_by_random_key(
        _explode_with_random_keys(_count_duplicates(hashed.select(*_KEY)), seed),
        n_rows,
        size,
    )
    is_first_copy_sampled = expr(_random_key_sql(seed, "0L")) <= threshold
    later_copies_filter = KeyBloomFilter(
        sampled_keys.filter(~is_first_copy_sampled), col(_KEY[0])
    )
    candidates = later_copies_filter.mark(hashed, col(_KEY[0]), "_likely").filter(
        is_first_copy_sampled | col("_likely")
    )
    distinct_candidates = _count_duplicates(candidates.drop("_likely")).drop("_copies")
    sampled = distinct_candidates.join(
        _count_duplicates(sampled_keys.select(*_KEY)), list(_KEY)
    )
    return _explode_with_random_keys(sampled, seed).select(*map(column, df.columns))


def nested_samples(keyed: DataFrame, fractions: list[float]) -> list[Column]:
    """Return one predicate per fraction that selects exactly that fraction of `keyed`, rounded half to even.

    `keyed` must already have random keys. Each sample contains all smaller ones.
    """
    random_key = _derive_random_key("sample")
    random_keys = keyed.select(lit(0).alias("series"), random_key.alias("value"))
    stats = order_statistics(
        random_keys,
        lambda count: [max(round(fraction * count) - 1, 0) for fraction in fractions],
    )
    sizes = [round(fraction * stats[0].count) if stats else 0 for fraction in fractions]
    return [
        random_key <= stats[0].at[size - 1] if size else lit(False) for size in sizes
    ]


def train_test_split(
    df: DataFrame, test_size: float = DEFAULT_TEST_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append `subset`: 'test' for exactly `test_size * n` random rows, rounded up, and 'train' for the rest.

    The result is backed by a materialized table and keeps its random keys, so that folds and training can reuse both.
    """
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )

    def get_last_test_rank(count: int) -> int:
        return math.ceil(Fraction(str(test_size)) * count) - 1

    keyed = stored_draws(df, seed)
    random_key = _derive_random_key(f"split {seed}")
    random_keys = keyed.select(lit(0).alias("series"), random_key.alias("value"))
    stats = order_statistics(random_keys, lambda count: [get_last_test_rank(count)])
    is_test = (
        random_key <= stats[0].at[get_last_test_rank(stats[0].count)]
        if stats
        else lit(False)
    )
    return keyed.withColumn("subset", when(is_test, "test").otherwise("train"))


def stratified_folds(
    df: DataFrame, label: str, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append a 0-based `fold`, distributing every class across the folds as evenly as its size allows.

    As with `train_test_split`, the result is backed by a materialized table and keeps its random keys.
    """
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, not {n_folds}")

    def get_boundary_ranks(count: int) -> list[int]:
        return [-(-count * fold // n_folds) - 1 for fold in range(1, n_folds)]

    keyed = stored_draws(df, seed)
    random_key = _derive_random_key(f"folds {seed}")
    stratum = xxhash64(column(label))
    stats_by_class = order_statistics(
        keyed.select(stratum.alias("series"), random_key.alias("value")),
        get_boundary_ranks,
    )
    fold = when(lit(False), 0)
    for label_hash, stats in stats_by_class.items():
        fold_index = sum(
            (random_key > stats.at[rank]).cast("int")
            for rank in get_boundary_ranks(stats.count)
        )
        fold = fold.when(stratum == label_hash, fold_index)
    return keyed.withColumn("fold", fold)


def shuffle_rows(
    df: DataFrame, seed: int = DEFAULT_SEED, position: str = "row_position"
) -> DataFrame:
    """Prepend each row's 1-based position in a seeded random order.

    Rows are numbered within equally likely ranges of random keys, in parallel. The table of range offsets has at most
    2 ** POSITION_RANGE_BITS rows, which bounds both its running sum and its broadcast.
    """
    keyed = stored_draws(df, seed).withColumn(
        "_range", shiftright(RANDOM_KEY, 64 - POSITION_RANGE_BITS)
    )
    cumulative_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        keyed.groupBy("_range")
        .count()
        .select(
            "_range",
            (F.sum("count").over(cumulative_window) - col("count")).alias("_offset"),
        )
    )
    position_in_range = row_number().over(
        Window.partitionBy("_range").orderBy(
            RANDOM_KEY, expr(f"hash({_hash_inputs_sql(df)})")
        )
    )
    numbered = keyed.withColumn("_place", position_in_range).join(
        broadcast(offsets), "_range"
    )
    return numbered.select(
        (col("_offset") + col("_place")).alias(position), *map(column, df.columns)
    )


def stored_draws(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add random keys to `df` and materialize it, or return it unchanged if it already has them."""
    return (
        df
        if RANDOM_KEY in df.columns
        else materialize(with_random_key(df, seed), "draws")
    )


def _content_key(df: DataFrame) -> dict[str, Column]:
    return {name: expr(f"xxhash64('{name}', {_hash_inputs_sql(df)})") for name in _KEY}


def _count_duplicates(hashed: DataFrame) -> DataFrame:
    """Deduplicate rows by content hash, recording the number of occurrences in `_copies`."""
    agg_exprs = (
        f"first({name}) AS {name}" for name in map(quoted, hashed.drop(*_KEY).columns)
    )
    return hashed.groupBy(*_KEY).agg(
        F.count("*").alias("_copies"), *map(expr, agg_exprs)
    )


def _explode_with_random_keys(counted: DataFrame, seed: int) -> DataFrame:
    """Explode each content-hashed row into `_copies` rows, each with its own random key."""
    columns = [quoted(name) for name in counted.drop("_copies").columns]
    first_chunks = counted.selectExpr(
        *columns, "0L AS _start", f"least(_copies, {FIRST_COPIES}) AS _end"
    )
    overflow_chunks = (
        counted.filter(f"_copies > {FIRST_COPIES}")
        .selectExpr(
            "*",
            f"explode(sequence({FIRST_COPIES}L, _copies - 1, {COPIES_PER_RUN}L)) AS _start",
        )
        .selectExpr(
            *columns, "_start", f"least(_copies, _start + {COPIES_PER_RUN}) AS _end"
        )
        .repartition(
            counted.sparkSession.sparkContext.defaultParallelism, "_start", *_KEY
        )
    )
    copies = first_chunks.unionByName(overflow_chunks).selectExpr(
        *columns, "explode(sequence(_start, _end - 1)) AS _copy_no"
    )
    return copies.selectExpr(
        *columns, f"{_random_key_sql(seed, '_copy_no')} AS {RANDOM_KEY}"
    )


def _random_key_sql(seed: int, copy_index: str) -> str:
    return f"xxhash64({int(seed)}L, {', '.join(_KEY)}, {copy_index})"


def _bottom_k_by_random_key(
    keyed: DataFrame, n_rows: int, size: int
) -> tuple[DataFrame, int]:
    """Return the `size` rows with the smallest random keys, and the largest of those keys."""
    # Only the smallest keys can be sampled, so materialize only those. Retry with double the margin if too few remain.
    margin = 10 * math.sqrt(size) + 100
    while True:
        upper_bound = min(int((size + margin) / n_rows * 2**64) - 2**63, 2**63 - 1)
        candidates = materialize(keyed.filter(col(RANDOM_KEY) <= upper_bound), "sample")
        random_keys = candidates.select(
            lit(0).alias("series"), col(RANDOM_KEY).alias("value")
        )
        stats = order_statistics(
            random_keys, lambda count: [size - 1] if count >= size else []
        )
        if stats and stats[0].at:
            return (
                candidates.filter(col(RANDOM_KEY) <= stats[0].at[size - 1]),
                stats[0].at[size - 1],
            )
        margin *= 2


def _derive_random_key(salt: str) -> Column:
    """Derive a random key that is independent of the same row's keys for other salts."""
    return xxhash64(lit(salt), RANDOM_KEY)


def _hash_inputs_sql(df: DataFrame) -> str:
    """Build hash inputs that distinguish any two different rows. Spark's hashes skip nulls and treat -0.0 as 0.0."""
    inputs = []
    for field in sorted(df.schema, key=lambda field: field.name):
        name = quoted(field.name)
        inputs += [
            (
                name
                if isinstance(field.dataType, AtomicType)
                else f"to_json(array({name}))"
            ),
            f"{name} IS NULL",
        ]
        if isinstance(field.dataType, DoubleType | FloatType):
            inputs.append(f"if({name} = 0, string({name}), NULL)")
    return ", ".join(inputs)
