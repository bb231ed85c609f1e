"""A broadcast Bloom filter for prefiltering a large table by key without shuffling it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
)

from larder.workspace import materialize_narrow

# Maximum number of 64-bit words in the bitmap, regardless of the number of keys. Caps the broadcast size at 16 MiB.
SIEVE_WORDS = 2**20


class KeyBloomFilter:
    """A Bloom filter over 64-bit hash keys. It allows false positives but no false negatives.

    Callers follow it with an exact match. The false positive rate grows with the number of keys, which affects only
    performance.
    """

    def __init__(self, df: DataFrame, key: Column):
        words = df.groupBy(_word(key).alias("sieve_word")).agg(
            bit_or(_bit_mask(key)).alias("sieve_bits")
        )
        self._words = materialize_narrow(words, "sieve")

    def mark(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain the row's key."""
        joined = df.join(
            broadcast(self._words), _word(key) == col("sieve_word"), "left"
        )
        might_contain = (
            coalesce(col("sieve_bits"), lit(0)).bitwiseAND(_bit_mask(key)) != 0
        )
        return joined.withColumn(name, might_contain).drop("sieve_word", "sieve_bits")

    def sift(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return (
            self.mark(df, key, "sieve_passes")
            .filter("sieve_passes")
            .drop("sieve_passes")
        )


def _word(key: Column) -> Column:
    return shiftrightunsigned(key, 6) % SIEVE_WORDS


def _bit_mask(key: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
