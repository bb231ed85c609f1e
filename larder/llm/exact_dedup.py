"""Exact deduplication by progressive refinement: by length, then by prefix hash, then by full digest.

The first pass stores only a length and a prefix hash per document. A document that is unique on either has no
duplicate. The second pass normalises and hashes full texts for the remaining groups only. Everything runs in the JVM.

Texts are equal when they are identical after lower-casing A to Z. A null text equals the empty string, and texts of any
length are compared in full. The row with the largest id is kept; null ids rank lowest, and exactly one of several rows
with the same id and text is kept. Empty input gives an empty result. Other columns may have any names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from larder.functions.values import column
from larder.llm.texts import fold_ascii, text_or_empty
from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.operators.sieve import KeyBloomFilter
from larder.workspace import materialize

PREFIX_CHARS = 256


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and the columns named in `carry`.

    No text is shuffled. Groups are pre-aggregated, and very large ones are salted when joined back to their members.
    """
    hashed = _hash_duplicate_candidates(docs, id_column, text_column)
    passthrough = struct(
        "doc_id",
        *(col("row")[name].alias(f"carried_{i}") for i, name in enumerate(carry)),
    )
    sort_key = struct("doc_id", monotonically_increasing_id().alias("row_no"))
    members = materialize(
        hashed.select("digest", sort_key.alias("own"), passthrough.alias("row")),
        "copies",
    )

    candidates = members.filter(col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max("own").alias("winner"), count("*").alias(GROUP_ROWS)
    )
    joined = GroupSummary(groups.filter(col(GROUP_ROWS) > 1), ["digest"]).join_onto(
        candidates, "left"
    )
    canonical = coalesce("winner", "own")
    return joined.unionByName(
        members.filter(col("digest").isNull()), allowMissingColumns=True
    ).select(
        "own.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce(GROUP_ROWS, lit(1)).alias("group_size"),
        (canonical["row_no"] == col("own.row_no")).alias("kept"),
        *(col(f"row.carried_{i}").alias(name) for i, name in enumerate(carry)),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate documents, keeping all columns. Only duplicate candidates are shuffled, one per group and task."""
    hashed = _hash_duplicate_candidates(docs, id_column, text_column)
    candidates = hashed.filter("survives").groupBy("digest")
    deduplicated = candidates.agg(max_by("row", struct("doc_id")).alias("row"))
    return (
        hashed.filter("NOT survives")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _hash_duplicate_candidates(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return each full `row` and its `doc_id`, with a `digest` only if it `survives` the length and prefix filters."""
    doc_columns = column(id_column).alias("doc_id"), text_or_empty(text_column).alias(
        "text"
    )
    df = docs.select(struct("*").alias("row"), *doc_columns)
    text = col("text")
    length_key = xxhash64(octet_length(text))
    prefix_key = xxhash64(
        octet_length(text), fold_ascii(substring(text, 1, PREFIX_CHARS))
    )

    fingerprints = materialize(
        df.select(length_key.alias("length"), prefix_key.alias("prefix")), "sketches"
    )
    same_length = _duplicate_key_filter(fingerprints, col("length")).sift(
        fingerprints, col("length")
    )
    flagged = _duplicate_key_filter(same_length, col("prefix")).mark(
        df, prefix_key, "survives"
    )
    return flagged.withColumn(
        "digest", when(col("survives"), unhex(sha2(fold_ascii(text), 256)))
    )


def _duplicate_key_filter(df: DataFrame, key: Column) -> KeyBloomFilter:
    return KeyBloomFilter(
        df.groupBy(key.alias("key")).count().filter("count > 1"), col("key")
    )
