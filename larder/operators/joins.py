"""Join per-group aggregates back onto their source rows, handling high-cardinality and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from larder.functions.values import any_of, column, quoted
from larder.workspace import materialize_narrow

GROUP_ROWS = "group_rows"

# Broadcast threshold for a summary, measured as the size of its rows serialized to JSON.
BROADCAST_BYTES = 64 * 2**20
# Groups with more rows than this are salted across several tasks in a shuffle join.
ROWS_PER_SALT = 2_000_000
MAX_SALTS = 100_000


class GroupSummary:
    """A materialized table with a few rows per group of `keys`, and the group's row count in `group_rows`.

    Table metrics are observed during the write. Extra metrics passed as `figures` are collected in the same pass.
    """

    def __init__(self, summary_df: DataFrame, keys: Sequence[str], **figures: Column):
        observation = Observation()
        figures |= {
            "n_bytes": expr("sum(octet_length(to_json(struct(*))))"),
            "n_rows": F.sum(GROUP_ROWS),
            "n_null_keys": count_if(any_of(column(key).isNull() for key in keys)),
        }
        observed_df = summary_df.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
        self.table = materialize_narrow(observed_df, "group-summary")
        self.figures = {name: value or 0 for name, value in observation.get.items()}
        self._keys = keys

    def join_onto(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` with the summary using null-safe key matching.

        A small summary is broadcast to avoid shuffling `df`. Otherwise large groups are salted, so that no single
        task receives an entire large group.
        """
        aliases = {key: f"_key_{index}" for index, key in enumerate(self._keys)}
        # Plain equality lets Spark use its much smaller hash table for integer keys.
        equality_op = "<=>" if self.figures["n_null_keys"] else "="
        conditions = [
            f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
        ]
        if self.figures["n_bytes"] <= BROADCAST_BYTES:
            summary_df = broadcast(self.table)
        else:
            df, summary_df = self._salt_large_groups(df)
            conditions.append("_row_salt = _summary_salt")
        joined_df = df.join(
            summary_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
        )
        return joined_df.drop(*aliases.values(), "_row_salt", "_summary_salt")

    def _salt_large_groups(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Assign a salt to each input row and replicate each summary row for every salt in its group.

        A salted group holds over 1 / MAX_SALTS of the rows, which bounds the broadcast lookup. The salt comes from the
        input partition ID, so it also distributes exact duplicates and is stable across task retries.
        """
        group_hash = xxhash64(*map(column, self._keys))
        rows_per_salt = max(ROWS_PER_SALT, self.figures["n_rows"] // MAX_SALTS)
        large_groups = (
            self.table.filter(col(GROUP_ROWS) > rows_per_salt)
            .groupBy(group_hash.alias("_group"))
            .agg(ceil(F.max(GROUP_ROWS) / rows_per_salt).cast("int").alias("_salts"))
        )
        n_salts = coalesce("_salts", lit(1))

        def add_salt(input_df: DataFrame, name: str, salt: Column) -> DataFrame:
            joined_df = input_df.join(
                broadcast(large_groups), group_hash == col("_group"), "left"
            )
            return joined_df.withColumn(name, salt).drop("_group", "_salts")

        return (
            add_salt(df, "_row_salt", spark_partition_id() % n_salts),
            add_salt(
                self.table, "_summary_salt", explode(sequence(lit(0), n_salts - 1))
            ).hint("merge"),
        )


def with_group_aggregates(df: DataFrame, key: str, *figures: Column) -> DataFrame:
    """Add per-`key` aggregates to each row. Unlike a window, this keeps a large group distributed across tasks."""
    summary_df = df.groupBy(column(key)).agg(*figures, count("*").alias(GROUP_ROWS))
    return GroupSummary(summary_df, [key]).join_onto(df).drop(GROUP_ROWS)
