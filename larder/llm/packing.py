"""Pack documents into fixed-size token windows with a consistent source mixture, using deficit round-robin.

Each source is a queue of documents in seeded random order. Every round credits a queue with its share of one window.
The queue emits as many whole tokens as its credit allows, and the deficit carries over (Shreedhar and Varghese 1996).
Windows are consecutive slices of that output, so all but the last are full.

Documents can be split anywhere, so after r rounds a queue has emitted r quanta, rounded to a whole token. Each
partition can therefore compute its starting deficits independently, and the result matches that of a single
sequential scheduler regardless of input partitioning.

Placing a piece takes one step per queue, so scheduling has two levels. The largest sources are scheduled alongside one
shared queue, which a second deficit round-robin fills from the remaining sources. Second-level quanta are stored in a
table, so the number of sources is unbounded.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from larder.functions.values import column
from larder.llm.arrays import (
    expand_ranges,
    map_batches,
    lengths_to_offsets,
    pack_binary_array,
    run_starts,
    slice_batches,
    unpack_binary_array,
)
from larder.llm.bpe import BpeCodec
from larder.llm.vocabulary import ID_TYPE
from larder.operators.joins import with_group_aggregates
from larder.workspace import materialize

# The largest MAX_QUEUES sources get first-level queues, on top of those with an explicit proportion. The rest share one.
MAX_QUEUES = 128
# Queues are split into buckets (`lane`) of about this many tokens, to spread a large source over many tasks.
LANE_TOKENS = 2**20
MIN_LANES = 4096
CREDIT_BITS = 16
# Half a token, so that the queues' rounding errors cancel instead of all favouring the first queue.
INITIAL_CREDIT = 1 << CREDIT_BITS - 1


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A schedule for queues of `lengths` tokens, credited `quanta` per round in units of 2**-CREDIT_BITS tokens."""

    lengths: np.ndarray
    quanta: np.ndarray

    def turns(
        self, queue: np.ndarray, start_pos: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token spans at turn boundaries and return each part's span index, queue position and length."""
        step = np.maximum(self.quanta[queue], 1 << CREDIT_BITS)
        first_turn = _round_for_position(start_pos, step)
        n_turns = _round_for_position(start_pos + n_tokens - 1, step) - first_turn + 1
        span = np.repeat(np.arange(len(queue)), n_turns)
        turn = expand_ranges(first_turn, n_turns)
        starts = np.maximum(_tokens_sent(turn, step[span]), start_pos[span])
        ends = np.minimum(
            _tokens_sent(turn + 1, step[span]), (start_pos + n_tokens)[span]
        )
        return span, starts, ends - starts

    def output_position(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by all queues before the given token. Earlier queues have had one extra turn."""
        current_round = _round_for_position(position, self.quanta[queue])
        n_emitted = position.copy()
        for other_queue, (length, quantum) in enumerate(zip(self.lengths, self.quanta)):
            rounds = np.minimum(
                current_round + (other_queue < queue),
                _round_for_position(length, quantum) + 1,
            )
            n_emitted += np.minimum(_tokens_sent(rounds, quantum), length) * (
                other_queue != queue
            )
        return n_emitted


def pack_documents(
    docs: DataFrame,
    codec: BpeCodec,
    end_id: int,
    window: int = 4096,
    proportions: Mapping[str, float] | None = None,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Tokenise each document, append `end_id`, and assign every token to exactly one piece.

    Each piece has `doc_id`, `source`, `doc_tokens`, `start` (within the document), `length`, `sequence_id`, `offset`
    (within the sequence) and 32-bit `ids`. `proportions` sets a source's share of each window; unlisted sources split
    the remainder by size. When a queue is exhausted, the remaining queues fill the windows in their relative proportions.

    A null or empty text yields only `end_id`, and long texts span multiple windows. Null sources count as one source.
    Null ids and duplicate rows are packed normally. Empty input produces an empty result, and other columns are
    ignored. Every source keeps its share regardless of the source count, so more sources mean shorter pieces.
    """
    proportions = dict(proportions or {})
    if (
        window < 1
        or min(proportions.values(), default=0) < 0
        or sum(proportions.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "the window must be positive, and proportions non-negative with a sum of at most 1"
        )
    id_bytes = 2 if max(codec.vocabulary_size, end_id + 1) <= 2**16 else 4
    rows = docs.select(
        column(id_column).alias("doc_id"),
        column(source_column).cast("string").alias("source"),
        column(text_column).alias("text"),
    )
    encoded = codec.encode(rows, keep=["doc_id", "source"], id_bytes=id_bytes)
    with_end_token = encoded.withColumn(
        "ids", concat("ids", lit(end_id.to_bytes(id_bytes, "little")))
    )
    derived_cols = {
        "n_tokens": (F.length("ids") / id_bytes).cast("long"),
        "draw": xxhash64("doc_id", "ids", lit(seed)),
    }
    tokenised = materialize(with_end_token.withColumns(derived_cols), "tokens")

    sources, schedule = _plan_queues(tokenised, proportions, window)
    queued = _assign_queue_positions(tokenised, sources, schedule.lengths, window, seed)

    def build_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "ids"):
            queue, start_pos, n_tokens = (
                batch[name].to_numpy() for name in ("queue", "position", "n_tokens")
            )
            row, start, length, output_pos = _split_into_pieces(
                schedule, queue, start_pos, n_tokens, window
            )
            ids = pack_binary_array(
                unpack_binary_array(batch["ids"], f"<u{id_bytes}")[0].astype(ID_TYPE),
                lengths_to_offsets(length),
            )
            doc_cols = (
                batch.select(["doc_id", "source", "doc_tokens"]).take(row).columns
            )
            yield [
                *doc_cols,
                batch["start"].to_numpy()[row] + start,
                length,
                output_pos // window,
                output_pos % window,
                ids,
            ]

    piece_schema = "source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
    return map_batches(
        queued,
        build_pieces,
        StructType([queued.schema["doc_id"], *StructType.fromDDL(piece_schema)]),
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per window: `sequence_id`, `n_tokens`, 32-bit `ids` padded to full length, and `piece_offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        lit(window * ID_TYPE.itemsize),
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return windows.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("pieces.offset").alias("piece_offsets"),
    )


def _plan_queues(
    tokenised: DataFrame, proportions: dict[str, float], window: int
) -> tuple[list[str], DeficitRoundRobin]:
    """Return the sources of queues 1 and up, and the schedule. Queue 0 is the shared queue."""
    source_totals = (
        tokenised.filter(col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("n_tokens").alias("n"))
    )
    by_priority = source_totals.orderBy(
        ~col("source").isin(list(proportions)), desc("n"), "source"
    )
    sizes = dict(sorted(by_priority.take(len(proportions) + MAX_QUEUES)))
    total_tokens = tokenised.agg(F.sum("n_tokens")).first()[0] or 0
    sizes = {None: total_tokens - sum(sizes.values()), **sizes}

    remaining_share = max(0.0, 1 - sum(proportions.get(source, 0) for source in sizes))
    remaining_tokens = max(
        1, sum(n for source, n in sizes.items() if source not in proportions)
    )
    shares = [
        proportions.get(source, remaining_share * n / remaining_tokens)
        for source, n in sizes.items()
    ]
    quanta = [max(1, round(share * window * 2**CREDIT_BITS)) for share in shares]
    return list(sizes)[1:], DeficitRoundRobin(
        np.array(list(sizes.values())), np.array(quanta)
    )


def _assign_queue_positions(
    tokenised: DataFrame,
    sources: list[str],
    lengths: np.ndarray,
    window: int,
    seed: int,
) -> DataFrame:
    """Return spans of `n_tokens` tokens, each with its `start` in the document, its `queue` and its queue `position`."""
    total_tokens = int(lengths.sum())
    bucket_tokens = min(LANE_TOKENS, 1 + total_tokens // MIN_LANES)

    def assign_random_positions(docs: DataFrame, key: str, length: Column) -> DataFrame:
        bucketed = docs.withColumn("lane", pmod("draw", ceil(length / bucket_tokens)))
        return _with_positions(
            bucketed, key, ["draw", "doc_id"], int(lengths.max()) // bucket_tokens
        )

    queue = coalesce(
        array_position(lit(sources).cast("array<string>"), col("source")), lit(0)
    )
    docs = tokenised.withColumn("queue", queue)
    queue_tokens = lit(lengths.tolist())[col("queue")]
    has_second_level = len(sources) >= MAX_QUEUES and lengths[0] > 0
    first_level = assign_random_positions(
        docs.filter("queue > 0") if has_second_level else docs, "queue", queue_tokens
    )
    columns = [
        "doc_id",
        "source",
        "doc_tokens",
        "start",
        "queue",
        "position",
        "n_tokens",
        "ids",
    ]
    first_level = first_level.withColumns(
        {"doc_tokens": col("n_tokens"), "start": lit(0).cast("long")}
    ).select(columns)
    if not has_second_level:
        return first_level

    shared_docs = docs.filter("queue = 0").withColumn(
        "member", coalesce(concat(lit("+"), "source"), lit(""))
    )
    shared_docs = with_group_aggregates(
        shared_docs, "member", F.sum("n_tokens").alias("source_tokens")
    )
    second_level = _schedule_shared_queue(
        assign_random_positions(shared_docs, "member", col("source_tokens")),
        math.ceil(total_tokens / window),
        seed,
    )
    return first_level.union(second_level.select(columns))


def _schedule_shared_queue(docs: DataFrame, n_rounds: int, seed: int) -> DataFrame:
    """Fill the shared queue by deficit round-robin from documents that have a `position` within their source.

    A source's quantum is `source_tokens`, in units of 1 / `n_rounds` tokens. Its initial credit is a seeded random
    fraction of a token, so that sources with less than one token per round do not all emit in the same round.
    """

    def split_into_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, "ids"):
            names = ("position", "n_tokens", "source_tokens", "credit")
            start_pos, n_tokens, quantum, credit = (
                batch[name].to_numpy() for name in names
            )
            row, position, length, round_index = _split_by_round(
                start_pos, n_tokens, quantum, credit, n_rounds
            )
            token_bytes = unpack_binary_array(batch["ids"], "u1")[0]
            ids = pack_binary_array(
                token_bytes,
                lengths_to_offsets(length * (len(token_bytes) // n_tokens.sum())),
            )
            doc_cols = (
                batch.select(["doc_id", "source", "queue", "n_tokens"])
                .take(row)
                .columns
            )
            yield [
                *doc_cols,
                position - start_pos[row],
                length,
                round_index,
                position,
                ids,
            ]

    with_credit = docs.withColumn(
        "credit", pmod(xxhash64("member", lit(seed)), lit(n_rounds))
    )
    turn_schema = "source string, queue long, doc_tokens long, start long, n_tokens long, lane long, place long, ids binary"
    turns = map_batches(
        with_credit,
        split_into_turns,
        StructType([docs.schema["doc_id"], *StructType.fromDDL(turn_schema)]),
    )
    return _with_positions(
        materialize(turns, "turns"), "queue", ["source", "place"], n_rounds
    )


def _split_by_round(
    start_pos, n_tokens, quantum, credit, n_rounds: int
) -> tuple[np.ndarray, ...]:
    """Split documents at turn boundaries and return each part's row index, position in its source, length and round."""
    if (int(quantum.max()) + 1) * n_rounds >= 2**62:
        start_pos = start_pos.astype(object)
        quantum = quantum.astype(object)

    def get_round(
        position: np.ndarray, step: np.ndarray, initial_credit: np.ndarray
    ) -> np.ndarray:
        return (((position + 1) * n_rounds - initial_credit - 1) // step).astype(
            np.int64
        )

    step = np.maximum(quantum, n_rounds)
    first_turn = get_round(start_pos, step, credit)
    n_turns = get_round(start_pos + n_tokens - 1, step, credit) - first_turn + 1
    row = np.repeat(np.arange(len(start_pos)), n_turns)
    turn = expand_ranges(first_turn, n_turns)
    starts = np.maximum((credit[row] + turn * step[row]) // n_rounds, start_pos[row])
    ends = np.minimum(
        (credit[row] + (turn + 1) * step[row]) // n_rounds, (start_pos + n_tokens)[row]
    )
    return (
        row,
        starts.astype(np.int64),
        (ends - starts).astype(np.int64),
        get_round(starts, quantum[row], credit[row]),
    )


def _with_positions(
    bucketed: DataFrame, key: str, order_by: list[str], n_buckets: int
) -> DataFrame:
    """Add the `position` of each row's first token within its `key`, using a three-level prefix sum.

    Sums run over rows within a bucket (`lane`) sorted by `order_by`, buckets within a band, and bands within a key.
    """

    def exclusive_prefix_sum(size_column: str, window_spec: Window) -> Column:
        return F.sum(size_column).over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_column)

    band = floor(col("lane") / (1 + math.isqrt(n_buckets)))
    buckets = (
        bucketed.groupBy(key, "lane")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("band", band)
    )
    bands = buckets.groupBy(key, "band").agg(F.sum("size").alias("band_size"))
    bands = bands.withColumn(
        "band_start",
        exclusive_prefix_sum("band_size", Window.partitionBy(key).orderBy("band")),
    )
    offset_in_band = exclusive_prefix_sum(
        "size", Window.partitionBy(key, "band").orderBy("lane")
    )
    buckets = buckets.join(bands, [key, "band"]).withColumn(
        "lane_start", col("band_start") + offset_in_band
    )
    offset_in_bucket = exclusive_prefix_sum(
        "n_tokens", Window.partitionBy(key, "lane").orderBy(*order_by)
    )
    with_offsets = bucketed.withColumn("in_lane", offset_in_bucket).join(
        buckets, [key, "lane"]
    )
    return with_offsets.select(
        *bucketed.columns, (col("lane_start") + col("in_lane")).alias("position")
    )


def _split_into_pieces(
    schedule: DeficitRoundRobin, queue, start_pos, n_tokens, window: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's row index, start offset within that row, length and output position, in token order."""
    row, position, length = schedule.turns(queue, start_pos, n_tokens)
    shift = schedule.output_position(queue[row], position) - position
    run_offsets = np.union1d(run_starts(row), run_starts(shift))
    row = row[run_offsets]
    shift = shift[run_offsets]
    length = np.add.reduceat(length, run_offsets)
    output_starts = position[run_offsets] + shift

    n_windows = (output_starts + length - 1) // window - output_starts // window + 1
    run = np.repeat(np.arange(len(row)), n_windows)
    sequence = expand_ranges(output_starts // window, n_windows)
    piece_starts = np.maximum(sequence * window, output_starts[run])
    piece_ends = np.minimum((sequence + 1) * window, (output_starts + length)[run])
    return (
        row[run],
        piece_starts - (shift + start_pos[row])[run],
        piece_ends - piece_starts,
        piece_starts,
    )


def _tokens_sent(rounds: np.ndarray, quantum: np.ndarray) -> np.ndarray:
    return (INITIAL_CREDIT + rounds * quantum) >> CREDIT_BITS


def _round_for_position(position: np.ndarray, quantum: np.ndarray) -> np.ndarray:
    """Return the first round (zero-based) after which a queue has enough credit to emit the token at `position`."""
    return (((position + 1) << CREDIT_BITS) - INITIAL_CREDIT - 1) // quantum
