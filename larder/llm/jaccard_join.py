"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Deduplicate documents with identical shingle sets into a single node.
2. Prune sets that have too many unique shingles (found in no other set) to match anything. Counting these in a fixed
   range of the hash space gives a guaranteed lower bound, which eliminates most of a corpus.
3. Index and probe the remaining sets by pigeonhole signatures, which have no false negatives.
4. Verify sets that share a signature in bounded-size blocks, comparing their words rather than their hashes.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from larder.functions.values import column
from larder.llm.arrays import map_batches, lengths_to_offsets, slice_batches
from larder.llm.bucket_links import CandidateLinker
from larder.llm.pigeonhole import PigeonholeScheme
from larder.llm.shingles import JaccardThreshold, shingle_hashes
from larder.llm.texts import text_or_empty
from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.operators.sieve import KeyBloomFilter
from larder.session import session_settings
from larder.workspace import materialize, materialize_narrow, materialized

# Fraction of the hash space searched for unique shingles, as a multiple of the maximum Jaccard distance.
SHINGLE_COUNT_MARGIN = 1.5
# Probe selection penalises subsets that occur in at least this many sets. Rarer subsets all have the same cost.
MIN_CROWD = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of `n_words`-shingles have a Jaccard similarity of at least `percent` / 100.

    Null texts and texts without words never match. Long texts are not truncated, and the threshold is inclusive.
    Duplicate rows belong to the same cluster. A cluster's id is null only if all its document ids are null. Empty
    input produces an empty result, and other columns may have any names.
    """

    n_words: int = 5
    percent: int = 80
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("n_words must be positive, and percent from 1 to 100")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles`, `component_id` (lowest id in its cluster) and `component_size`."""
        return self._classify(docs).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("leader.doc_id", "doc_id").alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `n_links`, the number of other rows it matches.

        Exact duplicates are counted without being compared. Unlike `classes`, this must compare every pair of distinct
        near-duplicates, so its runtime is quadratic in the cluster size.
        """
        profiles, sets, linker = self._join(docs)
        n_links = coalesce("n_links", lit(0))
        set_stats = sets.join(linker.link_counts(), "node", "left").withColumn(
            "n_links", n_links + col(GROUP_ROWS) - 1
        )
        linked = set_stats.filter("n_links > 0").select("digest", "n_links", GROUP_ROWS)
        return _join_set_stats(profiles, linked).select(
            "doc_id", n_links.alias("n_links")
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one full row per cluster, keeping the smallest id. Nearly all singletons avoid a shuffle."""
        clustered = self._classify(docs).filter(col("leader").isNotNull())
        keep_flags = materialize_narrow(
            clustered.selectExpr("key", "key = leader AS stays").distinct(), "fates"
        )
        marked = KeyBloomFilter(keep_flags, col("key.hash")).mark(
            self._rows(docs), col("key.hash"), "suspect"
        )
        is_first = row_number().over(Window.partitionBy("key").orderBy(lit(0))) == 1
        retained = (
            marked.filter("suspect")
            .select("key", "row")
            .join(keep_flags, "key", "left")
            .filter("stays IS NOT FALSE")
        )
        deduplicated = retained.withColumn("is_first", is_first).filter(
            "is_first OR stays IS NULL"
        )
        return (
            marked.filter("NOT suspect")
            .select("row.*")
            .union(deduplicated.select("row.*"))
        )

    def _rows(self, docs: DataFrame) -> DataFrame:
        """Return each input `row` as a struct, its `text`, and a `key` that identifies distinct rows and sorts by id."""
        doc_id = column(self.id_column).cast("long")
        text = text_or_empty(self.text_column)
        fields = {
            "nameless": doc_id.isNull(),
            "doc_id": doc_id,
            "hash": xxhash64(doc_id, text),
        }
        key = struct(*(value.alias(name) for name, value in fields.items()))
        return docs.select(
            struct("*").alias("row"), key.alias("key"), text.alias("text")
        )

    def _classify(self, docs: DataFrame) -> DataFrame:
        """Return each document's `key`, `doc_id` and `size`, plus `leader` and `component_size` for non-singletons."""
        profiles, sets, linker = self._join(docs)
        assigned = sets.withColumnRenamed(GROUP_ROWS, "copies").join(
            linker.components(), "node", "left"
        )
        assigned = assigned.withColumn("component", coalesce("component", "node"))
        aggregates = (
            F.min("key").alias("leader"),
            F.sum("copies").alias("component_size"),
            count("*").alias(GROUP_ROWS),
        )
        clusters = GroupSummary(
            assigned.groupBy("component").agg(*aggregates).filter("component_size > 1"),
            ["component"],
        )
        set_stats = clusters.join_onto(assigned).selectExpr(
            "digest", "leader", "component_size", f"copies AS {GROUP_ROWS}"
        )
        return _join_set_stats(profiles, set_stats)

    def _join(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, CandidateLinker]:
        """Return document profiles (`key`, `size`, `digest`), the distinct sets (one `node` each) and their linker."""
        rows = self._rows(docs).select("key", "text")
        with materialized(self._census(rows), "census") as shingle_stats:
            profiles = materialize(
                shingle_stats.select("key", "size", "digest"), "shingle-sets"
            )
            by_digest = shingle_stats.filter("size > 0").groupBy("digest", "size")
            sets = by_digest.agg(
                F.min("key").alias("key"),
                count("*").alias(GROUP_ROWS),
                F.min("row_no").alias("node"),
            )
            sets = materialize_narrow(sets, "distinct-sets")
            candidates = self._linkable(sets, shingle_stats, rows)
        return (
            profiles,
            sets,
            CandidateLinker(
                self._entries(candidates),
                candidates,
                JaccardThreshold(self.n_words, self.percent),
            ),
        )

    def _census(self, rows: DataFrame) -> DataFrame:
        """Return each document's `key`, `size`, `digest`, `shingles` in the sampled hash range, and a unique `row_no`."""
        hash_limit = min(
            2**64 - 1, int(2**64 * SHINGLE_COUNT_MARGIN * (100 - self.percent) / 100)
        )

        def profile_batch(
            batch: pa.RecordBatch, shingle_sets: list[np.ndarray]
        ) -> list:
            sampled = [
                tokens[: np.searchsorted(tokens, np.uint64(hash_limit))].view(np.int64)
                for tokens in shingle_sets
            ]
            return [
                *_set_sizes_and_digests(batch, shingle_sets),
                _to_list_array(sampled),
            ]

        shingle_stats = self._map_sets(
            rows, profile_batch, "size long, digest binary, shingles array<long>"
        )
        return shingle_stats.withColumn("row_no", monotonically_increasing_id())

    def _linkable(
        self, sets: DataFrame, shingle_stats: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Return the `node`, `size`, `copies` and a representative `text` of each set that may have a match.

        A shingle is unique to a set if its row count equals the duplicate count of the set in its first row. Rows are
        identified by row number because, unlike hashes, these compress well no matter how many partitions a document's
        shingles are shuffled to.
        """
        by_shingle = shingle_stats.select(
            "row_no", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        shingle_counts = by_shingle.agg(
            F.min("row_no").alias("node"), count("*").alias(GROUP_ROWS)
        )
        unique_counts = sets.join(
            shingle_counts.groupBy("node", GROUP_ROWS).count(),
            ["node", GROUP_ROWS],
            "left",
        )
        max_overlap = col("size") - coalesce("count", lit(0))
        linkable = unique_counts.filter(
            100 * max_overlap >= self.percent * col("size")
        ).withColumnRenamed(GROUP_ROWS, "copies")
        with _one_file_per_task(rows.sparkSession):
            linkable = materialize_narrow(
                linkable.select("key", "node", "size", "copies"), "linkable"
            )

        # A single groupBy deduplicates rows and attaches the texts. A join would shuffle them again.
        texts = KeyBloomFilter(linkable, col("key.hash")).sift(rows, col("key.hash"))
        fields = (
            first(name, ignorenulls=True).alias(name)
            for name in ("node", "size", "copies", "text")
        )
        candidates = (
            linkable.unionByName(texts, allowMissingColumns=True)
            .groupBy("key")
            .agg(*fields)
        )
        return materialize(
            candidates.filter("node IS NOT NULL").drop("key"), "linkable-texts"
        )

    def _entries(self, candidates: DataFrame) -> DataFrame:
        """Return rows of `signature`, `node`, `size` and `holds` (true for index entries, false for probes)."""
        scheme = PigeonholeScheme(self.percent)

        def list_subsets(batch: pa.RecordBatch, shingle_sets: list[np.ndarray]) -> list:
            return [
                _to_list_array(arrays)
                for arrays in zip(*map(scheme.subsets, shingle_sets))
            ]

        def list_probes(batch: pa.RecordBatch, shingle_sets: list[np.ndarray]) -> list:
            frequencies = batch["crowds"].flatten()
            pairs = list(
                zip(
                    *(
                        frequencies.field(name).to_numpy().tolist()
                        for name in ("signature", "others")
                    )
                )
            )
            offsets = lengths_to_offsets(
                batch["crowds"].value_lengths().fill_null(0).to_numpy()
            )
            match_counts = (
                dict(pairs[start:end]) for start, end in zip(offsets, offsets[1:])
            )
            return [
                _to_list_array(arrays)
                for arrays in zip(*map(scheme.probes, shingle_sets, match_counts))
            ]

        def list_neighbourhoods(
            batch: pa.RecordBatch, shingle_sets: list[np.ndarray]
        ) -> list:
            return [
                _to_list_array(
                    [scheme.neighbourhood(tokens) for tokens in shingle_sets]
                )
            ]

        def explode_signatures(
            df: DataFrame, signatures: Column | str, is_indexed: bool
        ) -> DataFrame:
            return df.select(
                explode(signatures).alias("signature"),
                "node",
                "size",
                lit(is_indexed).alias("holds"),
            )

        subsets = materialize(
            self._map_sets(
                candidates, list_subsets, "own array<long>, lower array<long>"
            ),
            "subsets",
        )
        subset_entries = explode_signatures(subsets, "own", True)
        signature_counts = subset_entries.groupBy("signature").agg(
            count("*").alias(GROUP_ROWS)
        )
        frequent = GroupSummary(
            signature_counts.filter(col(GROUP_ROWS) >= MIN_CROWD), ["signature"]
        )
        all_entries = subset_entries.union(explode_signatures(subsets, "lower", False))
        matched = frequent.join_onto(
            KeyBloomFilter(frequent.table, col("signature")).sift(
                all_entries, col("signature")
            )
        )
        frequency = struct(
            "signature", (col(GROUP_ROWS) - col("holds").cast("long")).alias("others")
        )
        with_counts = candidates.join(
            matched.groupBy("node").agg(collect_list(frequency).alias("crowds")),
            "node",
            "left",
        )
        probes = self._map_sets(
            with_counts, list_probes, "equal array<long>, larger array<long>"
        )
        probes = materialize(probes.drop("crowds"), "probes")

        deletions = explode_signatures(
            self._map_sets(candidates, list_neighbourhoods, "deleted array<long>"),
            "deleted",
            True,
        )
        probed_deletions = KeyBloomFilter(
            explode_signatures(probes, "larger", False), col("signature")
        ).sift(deletions, col("signature"))
        index = subset_entries.union(materialize(probed_deletions, "neighbourhoods"))
        return index.union(explode_signatures(probes, concat("equal", "larger"), False))

    def _map_sets(
        self, rows: DataFrame, derive_columns, added_schema: str
    ) -> DataFrame:
        """Replace `text` with the columns that `derive_columns` computes from each batch and its shingle hashes."""

        def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for batch in slice_batches(batches, "text"):
                shingle_sets = shingle_hashes(batch["text"], self.n_words)
                yield [
                    *batch.drop_columns("text").columns,
                    *derive_columns(batch, shingle_sets),
                ]

        passthrough_fields = [
            f"{name} {dtype}" for name, dtype in rows.drop("text").dtypes
        ]
        return map_batches(
            rows, transform_batches, ", ".join([*passthrough_fields, added_schema])
        )


def _join_set_stats(profiles: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Left-join `set_stats` onto the document profiles by digest, and add `doc_id`."""
    joined = GroupSummary(set_stats, ["digest"]).join_onto(
        profiles.filter("size > 0"), "left"
    )
    all_profiles = joined.unionByName(
        profiles.filter("size = 0"), allowMissingColumns=True
    )
    return all_profiles.withColumn("doc_id", col("key.doc_id"))


def _one_file_per_task(spark: SparkSession) -> AbstractContextManager:
    """Prevent scans from combining files, so that each task counts the shingles of at most one input split."""
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return session_settings(spark, {"spark.sql.files.openCostInBytes": split_bytes})


def _set_sizes_and_digests(
    batch: pa.RecordBatch, shingle_sets: list[np.ndarray]
) -> list:
    """Return the size and 128-bit digest of each shingle set."""
    return [
        [len(tokens) for tokens in shingle_sets],
        [xxhash.xxh3_128_digest(tokens) for tokens in shingle_sets],
    ]


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), np.concatenate(rows)
    )
