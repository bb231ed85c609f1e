"""Remove passages that already occur in an earlier document, using a distributed suffix array (Lee et al. 2022).

Shuffling every suffix would move the corpus dozens of times, so the array is built only where a duplicate is possible:

1. Documents are hash-partitioned into blocks, and each block emits its distinct anchors. Windows whose anchor occurs
   once in the corpus cannot be duplicates. Among documents with identical text, only the earliest is searched.
2. Each block deduplicates the remaining windows locally and shuffles them to their anchor's bucket.
3. Each bucket sorts its suffixes. In a run of equal suffixes, all those outside the earliest document are duplicates.
4. Each block removes the bytes covered by its duplicate windows.

The text is shuffled once; steps 1, 2 and 4 reuse that shuffle. To limit skew, even a passage shared by a third of all
documents reaches its bucket only once per block, and the distinct contexts of a very frequent phrase are spread over
all buckets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from larder.functions.values import column
from larder.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    pack_binary_array,
    run_starts,
    unpack_binary_array,
)
from larder.llm.suffix_sort import sort_suffixes
from larder.llm.text_blocks import (
    SharedAnchors,
    TextBlock,
    alternating_mask,
    bounded_slices,
    to_structured_array,
)
from larder.llm.texts import text_or_empty
from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.session import ship_library, get_shuffle_partitions
from larder.workspace import materialize

BLOCK_BYTES = 4 * 2**20
# Approximate maximum number of blocks per task, so that a task can group them without spilling.
BLOCKS_PER_TASK = 8
SORTS_PER_BLOCK = 4
# Every block sends a row to every bucket. Beyond this many buckets, each runs several sorts to avoid many tiny rows.
SINGLE_SORT_BUCKETS = 1024
MAX_SORTS_PER_BUCKET = 16
# Spreading an anchor's windows over all buckets shuffles a dozen times the bytes of its pieces, so it is reserved for
# hot anchors: those above a set share of the corpus, or with more pieces than one sort can hold.
HOT_PIECES_PER_BLOCK = 16
MIN_HOT_PIECES = 2**12
MAX_HOT_PIECES = 2**17

_RANGE_DTYPE = np.dtype([("start", "u4"), ("count", "u2")])
_OWNED_RANGE_DTYPE = np.dtype([*_RANGE_DTYPE.descr, ("doc_id", "i8"), ("sort", "u1")])
_COPIED_RANGE_DTYPE = np.dtype([*_RANGE_DTYPE.descr, ("source", "u4")])


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    hot_pieces: int | None = None,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal `removed` byte spans `(start, end)`, and the `kept`
    bytes. Removal can split a multi-byte character; `make_valid_utf8` converts such bytes to text. Substrings are
    matched against the original input and never span two documents.

    Null texts are treated as empty, and texts are never truncated. Rows with the same id are not deduplicated against
    each other, so duplicate rows get identical results. A row with a null id is left unchanged and does not affect
    other rows. Empty input gives an empty result, and other columns are ignored.

    An anchor with at least `hot_pieces` distinct pieces is spread over all buckets. By default this threshold scales
    with the corpus size. Neither it nor `block_bytes` affects the result.
    """
    if not 2 <= min_bytes <= 512:
        raise ValueError("min_bytes must be from 2 to 512")
    spark = docs.sparkSession
    ship_library(spark)
    rows = docs.select(
        column(id_column).cast("long"), text_or_empty(text_column).cast("binary")
    ).toDF("doc_id", "text")
    rows = rows.withColumn("row_key", xxhash64("doc_id", "text"))
    metadata = rows.selectExpr(
        "doc_id",
        "row_key",
        "octet_length(text) AS size",
        "unhex(sha2(text, 256)) AS digest",
    )
    metadata = materialize(metadata, "outlines")
    n_bytes = metadata.agg(F.sum(col("size") + 16)).first()[0] or 0
    n_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / block_bytes)
    )
    if hot_pieces is None:
        hot_pieces = min(
            max(HOT_PIECES_PER_BLOCK * n_blocks, MIN_HOT_PIECES), MAX_HOT_PIECES
        )
    steps = _DedupSteps(min_bytes, n_blocks, hot_pieces, *_bucket_layout(n_blocks))
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(n_blocks / BLOCKS_PER_TASK)
    )

    def group_by(key: str, df: DataFrame):
        return df.repartition(n_partitions, key).groupBy(key)

    with_markers = rows.unionByName(
        _find_duplicate_documents(metadata.filter(col("size") >= min_bytes)),
        allowMissingColumns=True,
    )
    blocks = group_by(
        "block", with_markers.withColumn("block", pmod("row_key", lit(n_blocks)))
    )
    anchors = blocks.applyInArrow(
        lambda key, block_docs: steps.list_anchors(key[0].as_py(), block_docs),
        "bucket long, block long, anchors binary, weights binary",
    )
    shared_anchors = group_by("bucket", anchors).applyInArrow(
        lambda anchor_rows: steps.find_shared(anchor_rows),
        "block long, bucket long, anchors binary, hot binary",
    )
    pieces = blocks.cogroup(group_by("block", shared_anchors)).applyInArrow(
        lambda key, block_docs, shared_rows: steps.send_pieces(
            key[0].as_py(), block_docs, shared_rows
        ),
        "bucket long, block long, ranges binary, text binary, copies binary",
    )
    repeats = group_by("bucket", pieces).applyInArrow(
        lambda piece_rows: steps.find_repeats(piece_rows),
        "block long, ranges binary, copies binary",
    )
    return blocks.cogroup(group_by("block", repeats)).applyInArrow(
        lambda block_docs, repeat_rows: steps.cut(block_docs, repeat_rows),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _bucket_layout(n_blocks: int) -> tuple[int, int]:
    """Return the number of buckets that receive pieces and the number of sorts per bucket."""
    n_sorts = SORTS_PER_BLOCK * n_blocks
    sorts_per_bucket = min(
        math.ceil(n_sorts / SINGLE_SORT_BUCKETS), MAX_SORTS_PER_BUCKET
    )
    return math.ceil(n_sorts / sorts_per_bucket), sorts_per_bucket


def _find_duplicate_documents(metadata: DataFrame) -> DataFrame:
    """Return the `doc_id` and `row_key` of each exact duplicate of a document with a smaller id."""
    groups = metadata.groupBy("digest").agg(
        F.min("doc_id").alias("earliest"), F.count("*").alias(GROUP_ROWS)
    )
    duplicates = GroupSummary(groups.filter(col(GROUP_ROWS) > 1), ["digest"]).join_onto(
        metadata
    )
    return duplicates.filter("doc_id > earliest").select("doc_id", "row_key")


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-bucket steps. Each shuffled row packs all data exchanged between one block and one bucket."""

    window: int
    n_blocks: int
    hot_pieces: int
    n_buckets: int
    sorts_per_bucket: int

    def list_anchors(self, block_id: int, docs: pa.Table) -> pa.Table:
        """List a block's anchors, weighted by distinct piece count. A repeated anchor has a weight of at least 2."""
        anchors = [np.empty(0, np.uint64)]
        weights = [np.empty(0, np.int64)]
        for pieces in TextBlock(docs, self.window, self.n_blocks).pieces():
            unique_anchors, counts = np.unique(pieces["anchor"], return_counts=True)
            repeated = pieces[np.isin(pieces["anchor"], unique_anchors[counts > 1])]
            piece_anchors = repeated["anchor"][
                np.unique(repeated["digest"], return_index=True)[1]
            ]
            distinct_counts = np.bincount(
                np.searchsorted(unique_anchors, piece_anchors),
                minlength=len(unique_anchors),
            )
            anchors.append(unique_anchors)
            weights.append(np.maximum(distinct_counts, np.minimum(counts, 2)))
        anchors = np.concatenate(anchors)
        weights = np.minimum(np.concatenate(weights), 2**16 - 1)
        buckets, bounds = _bucket_runs(anchors >> 32)
        packed = pack_binary_array(
            anchors.astype(np.uint32), bounds
        ), pack_binary_array(weights.astype(np.uint16), bounds)
        return _table(
            bucket=buckets,
            block=np.full_like(buckets, block_id),
            anchors=packed[0],
            weights=packed[1],
        )

    def find_shared(self, anchor_rows: pa.Table) -> pa.Table:
        anchors, bounds = unpack_binary_array(anchor_rows["anchors"], np.uint32)
        group_ids = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(
            group_ids, unpack_binary_array(anchor_rows["weights"], np.uint16)[0]
        )[group_ids]
        is_shared = totals > 1
        bounds = lengths_to_offsets(is_shared)[bounds]
        packed = pack_binary_array(anchors[is_shared], bounds), pack_binary_array(
            totals[is_shared] >= self.hot_pieces, bounds
        )
        shared_rows = _table(
            block=anchor_rows["block"],
            bucket=anchor_rows["bucket"],
            anchors=packed[0],
            hot=packed[1],
        )
        return shared_rows.filter(np.diff(bounds) > 0)

    def send_pieces(
        self, block_id: int, docs: pa.Table, shared_rows: pa.Table
    ) -> pa.Table:
        """Route pieces to buckets. Duplicates within the block are only listed, in a row that is returned unchanged."""
        block = TextBlock(docs, self.window, self.n_blocks)
        low_bits, bounds = unpack_binary_array(shared_rows["anchors"], np.uint32)
        anchors = (
            np.repeat(
                shared_rows["bucket"].to_numpy().astype(np.uint64) << 32,
                np.diff(bounds),
            )
            | low_bits
        )
        order = np.argsort(anchors)
        shared = SharedAnchors(
            anchors[order], unpack_binary_array(shared_rows["hot"], bool)[0][order]
        )

        def build_rows(buckets: np.ndarray, **payload: pa.Array) -> pa.Table:
            defaults = dict.fromkeys(
                ["ranges", "text", "copies"], pa.repeat(b"", len(buckets))
            )
            return _table(
                bucket=buckets,
                block=np.full_like(buckets, block_id),
                **(defaults | payload)
            )

        rows = [build_rows(np.empty(0, np.int64))]
        for pieces in block.pieces(shared) if len(anchors) else []:
            sources = block.first_copies(pieces)
            is_copy = sources != np.arange(len(pieces))
            copies = to_structured_array(
                _COPIED_RANGE_DTYPE,
                pieces["start"],
                pieces["count"],
                pieces["start"][sources],
            )[is_copy]
            rows.append(
                build_rows(
                    np.array([block_id]),
                    copies=pack_binary_array(copies, [0, len(copies)]),
                )
            )

            deduped = pieces[~is_copy]
            destinations = mix64(deduped["anchor"]) % np.uint64(
                self.n_buckets * self.sorts_per_bucket
            )
            order = np.argsort(destinations, kind="stable")
            bucket_ids, sort_ids = np.divmod(destinations[order], self.sorts_per_bucket)
            deduped, (buckets, bounds) = deduped[order], _bucket_runs(bucket_ids)
            ranges = to_structured_array(
                _OWNED_RANGE_DTYPE,
                deduped["start"],
                deduped["count"],
                block.id_at(deduped["start"]),
                sort_ids,
            )
            text = pack_binary_array(
                block.bytes_of(deduped),
                lengths_to_offsets(deduped["count"] + self.window - 1)[bounds],
            )
            rows.append(
                build_rows(buckets, ranges=pack_binary_array(ranges, bounds), text=text)
            )
        return pa.concat_tables(rows)

    def find_repeats(self, piece_rows: pa.Table) -> pa.Table:
        ranges, bounds = unpack_binary_array(piece_rows["ranges"], _OWNED_RANGE_DTYPE)
        text = unpack_binary_array(piece_rows["text"])[0]
        sizes = ranges["count"].astype(np.int64) + self.window - 1
        offsets = lengths_to_offsets(sizes)
        piece_ids = [np.empty(0, np.int64)]
        all_repeats = [np.empty(0, _RANGE_DTYPE)]
        for sort_id in np.unique(ranges["sort"]):
            indices = np.flatnonzero(ranges["sort"] == sort_id)
            local_ids, repeats = self._repeats_among(
                ranges[indices], text[expand_ranges(offsets[indices], sizes[indices])]
            )
            piece_ids.append(indices[local_ids])
            all_repeats.append(repeats)
        piece_ids = np.concatenate(piece_ids)
        order = np.argsort(piece_ids, kind="stable")
        repeats_by_block = pack_binary_array(
            np.concatenate(all_repeats)[order],
            np.searchsorted(piece_ids[order], bounds),
        )
        return _table(
            block=piece_rows["block"],
            ranges=repeats_by_block,
            copies=piece_rows["copies"],
        )

    def _repeats_among(
        self, ranges: np.ndarray, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece index and range of each run of windows that also occur in an earlier document."""
        counts = ranges["count"].astype(np.int64)
        starts = expand_ranges(
            lengths_to_offsets(counts + self.window - 1)[:-1], counts
        )
        order, equals_previous = sort_suffixes(text, starts, self.window)

        doc_ids = np.repeat(ranges["doc_id"], counts)[order]
        group_starts = np.flatnonzero(~equals_previous)
        is_repeat = np.empty(len(order), bool)
        is_repeat[order] = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            np.diff(group_starts, append=len(order)),
        )

        piece_offsets = lengths_to_offsets(counts)
        bounds = np.union1d(run_starts(is_repeat), piece_offsets)
        repeat_starts = bounds[:-1][is_repeat[bounds[:-1]]]
        lengths = np.diff(bounds)[is_repeat[bounds[:-1]]]
        piece_ids = np.searchsorted(piece_offsets, repeat_starts, "right") - 1
        return piece_ids, to_structured_array(
            _RANGE_DTYPE,
            ranges["start"][piece_ids] + repeat_starts - piece_offsets[piece_ids],
            lengths,
        )

    def cut(self, docs: pa.Table, repeat_rows: pa.Table) -> pa.Table:
        block = TextBlock(docs, self.window, self.n_blocks)
        is_repeat = np.append(block.windows_of(block.is_later_copy), False)
        ranges = unpack_binary_array(repeat_rows["ranges"], _RANGE_DTYPE)[0]
        copies = unpack_binary_array(repeat_rows["copies"], _COPIED_RANGE_DTYPE)[0]
        for batch in bounded_slices(ranges["count"]):
            is_repeat[expand_ranges(ranges["start"][batch], ranges["count"][batch])] = (
                True
            )
        for batch in bounded_slices(copies["count"]):
            start, count, source = (
                copies[name][batch] for name in _COPIED_RANGE_DTYPE.names
            )
            in_later_doc = np.repeat(block.id_at(start) > block.id_at(source), count)
            is_repeat[expand_ranges(start, count)] = (
                in_later_doc | is_repeat[expand_ranges(source, count)]
            )

        edges = np.flatnonzero(np.diff(is_repeat, prepend=False))
        starts = edges[::2]
        ends = edges[1::2] + self.window - 1
        rows = block.row_at(starts)
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        bounds = np.searchsorted(rows, np.arange(len(block.offsets)))
        spans = pc.make_struct(
            starts - block.offsets[rows],
            ends - block.offsets[rows],
            field_names=["start", "end"],
        )
        is_kept = alternating_mask(
            np.diff(
                np.stack([starts, ends], axis=1).ravel(),
                prepend=0,
                append=len(block.data),
            )
        )
        return _table(
            doc_id=block.doc_ids,
            n_bytes=np.diff(block.offsets),
            removed=pa.ListArray.from_arrays(bounds, spans),
            kept=pack_binary_array(
                block.data[is_kept],
                block.offsets - lengths_to_offsets(ends - starts)[bounds],
            ),
        )


def _bucket_runs(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode bucket ids, returning the id of each run and the run offsets."""
    starts = run_starts(buckets)
    return buckets[starts].astype(np.int64), np.append(starts, len(buckets))


def _table(**columns) -> pa.Table:
    return pa.table(columns)
