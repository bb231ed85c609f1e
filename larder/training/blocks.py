"""Cached block storage and distributed histogram aggregation for boosting passes.

Rows are binned once and packed into blocks of arrays, avoiding per-row conversion in each pass. Fits with the same rows
and binning share blocks and store only their scores separately. Blocks are distributed and immutable: updating scores
creates a new cached RDD, which is periodically checkpointed to the shared scratch folder. Recovering from a lost
executor therefore only requires reloading some blocks and replaying their score updates.
"""

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from larder.workspace import ScratchFolder

BLOCK_ROWS = 2**15
# A fit runs hundreds of passes, so small tables are aggregated on the driver: with two partitions regardless of result
# size, and with a few more within the byte limit. Row count is checked too, as few partitions may just mean few cores.
# Otherwise, partial sums are shuffled by part and tree-aggregated so that no task merges more than about FAN_IN
# partial sums per part. The totals stay on the executors, and only the results derived from them are collected.
MAX_COLLECTED_ROWS = 50_000
MAX_COLLECTED_SHARDS = 4
MAX_COLLECTED_BYTES = 2**20
BYTES_PER_CELL = 8
CELLS_PER_PART = 2**16
FAN_IN = 64
# An incremental pass rereads the shuffle output of earlier passes. Allow at most this many reread cells per cell saved.
MAX_REREAD_CELLS = 6
# Finished trees are re-evaluated in every pass until their scores are stored with the blocks. A rewrite is triggered
# once that overhead exceeds the rewrite cost, measured in tree evaluations: per row, plus a fixed cost per partition.
REWRITE_COST_PER_ROW = 2
REWRITE_COST_PER_SHARD = 700_000
# Checkpoint to the shared folder at this interval to bound the lineage and the recomputation after an executor loss.
REWRITES_PER_CHECKPOINT = 20

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"fit": pa.int32(), "part": pa.int32(), "payload": pa.binary()}
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)


class Block(NamedTuple):
    """Up to BLOCK_ROWS rows: bins (features x rows), class indices, random keys and a fit's scores (classes x rows)."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    scores: np.ndarray | None = None


class SharedBlock(NamedTuple):
    """A block shared across fits, with per-fit scores held separately. Scores are None until first stored."""

    rows: Block
    scores: Mapping[int, np.ndarray | None]

    def seen_by(self, fits: Iterable[int]) -> Iterator[tuple[int, Block]]:
        return (
            (fit, self.rows._replace(scores=self.scores[fit]))
            for fit in fits
            if fit in self.scores
        )


class Message(NamedTuple):
    """A record holding either a shared block, keyed by the first fit that uses it, or an indexed part of a result."""

    fit: int
    part: int
    payload: Any

    def to_arrow(self) -> pa.RecordBatch:
        columns = [[self.fit], [self.part], [pickle.dumps(self.payload, protocol=5)]]
        return pa.record_batch(columns, schema=_MESSAGE_ARROW_SCHEMA)


class Sums(NamedTuple):
    """A sparse statistics x cells array with sorted indices in `cells`. Most cells are empty at deep tree levels."""

    cells: np.ndarray
    figures: np.ndarray

    @staticmethod
    def joined(parts: Iterable["Sums"]) -> "Sums":
        return Sums(*(np.concatenate(arrays, axis=-1) for arrays in zip(*parts)))


class Rows(NamedTuple):
    """Unaggregated rows: group indices, bins (features x rows) and one statistic per row."""

    groups: np.ndarray
    bins: np.ndarray
    figures: np.ndarray

    @staticmethod
    def joined(chunks: Iterable["Rows"]) -> "Rows":
        return Rows(*(np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)))

    def at(self, positions: np.ndarray) -> "Rows":
        return Rows(*(array.take(positions, axis=-1) for array in self))


class SummaryPart(Protocol):
    """A contiguous range of summary cells whose result can be computed independently of the other cells."""

    n_cells: int

    def completed(self, total: Sums, previous: Any) -> Any:
        """Compute this part's full state from its total and its completed state in the previous pass."""

    def result(self, completed: Any) -> Any:
        """Extract the compact result to return to the driver."""


class GroupBatch(Protocol):
    """A contiguous range of groups with a bounded row count, for results that need raw rows rather than sums."""

    n_groups: int

    def completed(self, rows: Rows, previous: None) -> Any:
        """Compute this batch's full state from its rows. Group indices are relative to the batch's first group."""

    def result(self, completed: Any) -> Any:
        """Extract the compact result to return to the driver."""


class Summary(Protocol):
    """The aggregation for one fit in one pass: sums over blocks, split into `parts` in cell order.

    It may also buffer raw rows for `gatherings`, batches that are ordered by group and never leave the executors.
    """

    n_cells: int
    parts: Mapping[int, SummaryPart]
    gatherings: Sequence[GroupBatch]
    builds_on_earlier: bool

    def of(self, block: Block | None, row_buffer: list[Rows] | None = None) -> Sums:
        """Return a block's sums, or empty sums for None. Append its rows for the group batches to `row_buffer`."""

    def add_to(self, figures: np.ndarray, block: Block, row_buffer: list[Rows]) -> None:
        """Like `of`, but accumulate the sums into a dense statistics x cells array."""

    def standalone(self) -> "Summary":
        """Return an equivalent summary that does not depend on the previous pass."""

    def divided(self, cells_per_part: int) -> "Summary":
        """Split the summary into parts of about `cells_per_part` cells, unless they must align with another pass."""


class BlockTable(AbstractContextManager):
    """Cached blocks for one or more fits, in `n_shards` partitions. `n_rows` is the row count summed over all fits."""

    def __init__(self, blocks: DataFrame, n_shards: int, n_rows: int):
        self._n_shards = n_shards
        self._is_small = (
            n_rows <= MAX_COLLECTED_ROWS and n_shards <= MAX_COLLECTED_SHARDS
        )
        self._context = blocks.sparkSession.sparkContext
        self._n_cores = self._context.defaultParallelism
        self._blocks = blocks
        self._cached = _persist_blocks(
            blocks.rdd.map(lambda row: pickle.loads(row.payload))
        )
        self._superseded: list[RDD] = []
        self._updates: list[Broadcast] = []
        self._folder: ScratchFolder | None = None
        self._collected: dict[tuple[int, int], Any] = {}
        self._shuffled: _ShuffledPasses | None = None

    def summarise(self, summaries: Mapping[int, Summary]) -> dict[int, list]:
        """Run one shared pass and return the results of each fit's parts and group batches."""
        standalone = {fit: summary.standalone() for fit, summary in summaries.items()}
        driver_summaries = summaries if self._collected else standalone
        n_bytes = (self._n_shards - 2) * _count_cells(driver_summaries) * BYTES_PER_CELL
        shuffles_rows = any(summary.gatherings for summary in summaries.values())
        if self._is_small and n_bytes <= MAX_COLLECTED_BYTES and not shuffles_rows:
            results = self._collect_sums(driver_summaries)
        else:
            n_saved = _count_cells(standalone) - _count_cells(summaries)
            if (
                not self._shuffled
                or not n_saved
                or self._shuffled.n_cells > MAX_REREAD_CELLS * n_saved
            ):
                self._shuffled, self._collected = (
                    _ShuffledPasses(self._n_shards, self._n_cores),
                    {},
                )
                summaries = standalone
            results = self._shuffled.run(self._cached, summaries)
        self._drop_superseded()
        results_by_fit = {fit: [] for fit in summaries}
        for fit, _, result in results:
            results_by_fit[fit].append(result)
        return results_by_fit

    def rewrite_cost(self, n_rows: int) -> int:
        """Estimate the cost of rewriting `n_rows` rows, in single-row tree evaluations."""
        return REWRITE_COST_PER_SHARD * self._n_shards + REWRITE_COST_PER_ROW * n_rows

    def rewrite(self, scorers: Mapping[int, Callable[[Block], np.ndarray]]) -> None:
        """Rebuild the table with updated scores for the given fits, dropping all other fits.

        Unless a checkpoint is due, the new table is materialized lazily by the next pass.
        """
        update = self._context.broadcast(scorers)
        self._updates.append(update)
        updated = self._cached.map(
            lambda shared: _rescore_block(shared, update.value)
        ).filter(lambda shared: shared.scores)
        if len(self._updates) < REWRITES_PER_CHECKPOINT:
            self._superseded.append(self._cached)
        else:
            folder = ScratchFolder(self._blocks.sparkSession, "training-blocks")
            updated.map(_Compressed.of).saveAsPickleFile(
                f"{folder.path}/blocks", batchSize=1
            )
            self.close()
            self._folder = folder
            updated = self._context.pickleFile(f"{folder.path}/blocks", 1).coalesce(
                self._n_shards
            )
            updated = updated.map(_Compressed.restored)
        self._cached = _persist_blocks(updated)

    def close(self) -> None:
        self._cached.unpersist()
        self._shuffled = None
        self._drop_superseded()
        while self._updates:
            self._updates.pop().destroy()
        if self._folder:
            self._folder.discard()

    def _collect_sums(self, summaries: Mapping[int, Summary]) -> list[Message]:
        parts = _index_parts(summaries)
        partials = (
            self._cached.mapPartitions(partial(_sum_blocks, summaries))
            .map(_compress_message)
            .collect()
        )
        self._shuffled, self._collected = None, _complete_parts(
            parts, map(_expanded, partials), self._collected
        )
        return _build_results(parts, self._collected)

    def _drop_superseded(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()

    def __exit__(self, *exc_info) -> None:
        self.close()


class _ShuffledPasses:
    """A chain of incremental passes. Each part always maps to the same partition, co-located with its earlier sums."""

    def __init__(self, n_shards: int, n_cores: int):
        self.n_cells = 0
        self._n_shards = n_shards
        self._n_cores = n_cores
        self._n_tasks = 0
        self._places: dict[tuple[int, int], int] = {}
        self._parts: list[dict[tuple[int, int], SummaryPart]] = []
        self._addends: list[RDD] = []

    def run(self, blocks: RDD, summaries: Mapping[int, Summary]) -> list[Message]:
        """Run the next pass and collect the results of its parts."""
        summaries = {
            fit: summary.divided(CELLS_PER_PART) for fit, summary in summaries.items()
        }
        incremental_fits = {
            fit for fit, summary in summaries.items() if summary.builds_on_earlier
        }
        parts = [
            {key: part for key, part in prev.items() if key[0] in incremental_fits}
            for prev in self._parts
        ]
        self._parts = [*parts, _index_parts(summaries)]
        parts.append(self._parts[-1] | _index_group_batches(summaries))
        for key in parts[-1]:
            self._places.setdefault(key, len(self._places))
        self._n_tasks = self._n_tasks or min(self._n_cores, len(self._places))
        self._addends.append(
            self._shuffle(
                blocks.mapPartitions(partial(_sum_blocks, summaries)), parts[-1]
            )
        )
        self.n_cells += _count_cells(summaries)
        # The RDDs share a partitioner, so the union reads matching partitions in order without another shuffle.
        return (
            blocks.context.union(self._addends)
            .values()
            .mapPartitions(partial(_finalize_passes, parts))
            .collect()
        )

    def _shuffle(
        self, partials: RDD, parts: Mapping[tuple[int, int], SummaryPart]
    ) -> RDD:
        """Shuffle at most FAN_IN partial sums per part to its partition, as (pass index, partial sum) values."""
        slots = dict(self._places)
        pass_idx = len(self._addends)

        def add_keys(
            n_salts: int, shard: int, addends: Iterator[Message]
        ) -> Iterator[tuple[int, tuple[int, Message]]]:
            return (
                (slots[msg.fit, msg.part] * n_salts + shard % n_salts, (pass_idx, msg))
                for msg in addends
            )

        n_partials = self._n_shards
        while (n_partials := math.ceil(n_partials / FAN_IN)) > 1:
            keyed = partials.mapPartitionsWithIndex(partial(add_keys, n_partials))
            shuffled = keyed.partitionBy(
                min(self._n_cores, len(parts) * n_partials), int
            ).values()
            partials = shuffled.values().mapPartitions(
                partial(_reduce_partial_sums, parts)
            )
        return partials.mapPartitionsWithIndex(partial(add_keys, 1)).partitionBy(
            self._n_tasks, int
        )


class _Compressed(NamedTuple):
    size: int
    data: bytes

    @staticmethod
    def of(value: Any) -> "_Compressed":
        pickled = pickle.dumps(value, protocol=5)
        return _Compressed(len(pickled), pa.compress(pickled, "zstd", asbytes=True))

    def restored(self) -> Any:
        return pickle.loads(pa.decompress(self.data, self.size, "zstd"))


class _SumAccumulator:
    """Accumulates sparse sums, deferring the dense array allocation until a second partial sum is added."""

    def __init__(self, n_cells: int):
        self._n_cells = n_cells
        self._first: Sums | None = None
        self._dense = self._filled = None

    def add(self, sums: Sums) -> None:
        sums = Sums(sums.cells.astype(np.intp, copy=False), sums.figures + np.int64(0))
        if self._first is None:
            self._first = sums
            return
        for total, values in zip(self.dense(), sums.figures):
            np.add.at(total, sums.cells, values)
        self._filled[sums.cells] = True

    def dense(self) -> np.ndarray:
        """Return the running total as a dense statistics x cells array that callers may add to in place."""
        if self._dense is None:
            self._dense = np.zeros(
                (len(self._first.figures), self._n_cells), self._first.figures.dtype
            )
            self._filled = np.zeros(self._n_cells, bool)
            self.add(self._first)
        return self._dense

    def sums(self) -> Sums:
        if self._dense is None:
            return self._first
        cells = np.flatnonzero(self._filled | self._dense.any(axis=0))
        return Sums(cells, self._dense.take(cells, axis=1))


def _count_cells(summaries: Mapping[int, Summary]) -> int:
    return sum(summary.n_cells for summary in summaries.values())


def _index_parts(
    summaries: Mapping[int, Summary],
) -> dict[tuple[int, int], SummaryPart]:
    return {
        (fit, part_id): part
        for fit, summary in summaries.items()
        for part_id, part in summary.parts.items()
    }


def _index_group_batches(
    summaries: Mapping[int, Summary],
) -> dict[tuple[int, int], GroupBatch]:
    """Key group batches by fit and a negative part ID so they can be shuffled alongside summary parts."""
    return {
        (fit, ~idx): batch
        for fit, summary in summaries.items()
        for idx, batch in enumerate(summary.gatherings)
    }


def _sum_blocks(
    summaries: Mapping[int, Summary], blocks: Iterable[SharedBlock]
) -> Iterator[Message]:
    _prepare_worker()
    totals: dict[int, _SumAccumulator] = {}
    row_buffers: dict[int, list[Rows]] = {fit: [] for fit in summaries}
    for shared in blocks:
        for fit, block in shared.seen_by(summaries):
            if fit in totals:
                summaries[fit].add_to(totals[fit].dense(), block, row_buffers[fit])
            else:
                totals[fit] = _SumAccumulator(summaries[fit].n_cells)
                totals[fit].add(summaries[fit].of(block, row_buffers[fit]))
    for fit, summary in summaries.items():
        cells, stats = totals.pop(fit).sums() if fit in totals else summary.of(None)
        offsets = np.cumsum([0, *(part.n_cells for part in summary.parts.values())])
        bounds = np.searchsorted(cells, offsets)
        for part, offset, span in zip(
            summary.parts, offsets, map(slice, bounds, bounds[1:])
        ):
            yield Message(
                fit, part, _downcast_sums(Sums(cells[span] - offset, stats[:, span]))
            )
        if row_buffers[fit]:
            yield from _partition_rows(
                fit, summary.gatherings, Rows.joined(row_buffers.pop(fit))
            )


def _partition_rows(
    fit: int, group_batches: Sequence[GroupBatch], rows: Rows
) -> Iterator[Message]:
    order = rows.groups.argsort(kind="stable")
    offsets = np.cumsum([0, *(batch.n_groups for batch in group_batches)]).tolist()
    bounds = np.searchsorted(rows.groups.take(order), offsets)
    for idx, (offset, span) in enumerate(zip(offsets, map(slice, bounds, bounds[1:]))):
        batch_rows = rows.at(order[span])
        yield Message(fit, ~idx, batch_rows._replace(groups=batch_rows.groups - offset))


def _reduce_partial_sums(
    parts: Mapping[tuple[int, int], SummaryPart], addends: Iterable[Message]
) -> Iterator[Message]:
    totals: dict[tuple[int, int], _SumAccumulator] = {}
    row_chunks: dict[tuple[int, int], list[Rows]] = defaultdict(list)
    for fit, part, payload in addends:
        if isinstance(payload, Rows):
            row_chunks[fit, part].append(payload)
        else:
            totals.setdefault(
                (fit, part), _SumAccumulator(parts[fit, part].n_cells)
            ).add(payload)
    yield from (
        Message(*key, Rows.joined(row_chunks.pop(key))) for key in sorted(row_chunks)
    )
    yield from (Message(*key, totals.pop(key).sums()) for key in sorted(totals))


def _complete_parts(
    parts: Mapping[tuple[int, int], SummaryPart],
    addends: Iterable[Message],
    previous: Mapping,
) -> dict:
    totals = _reduce_partial_sums(
        parts, (msg for msg in addends if (msg.fit, msg.part) in parts)
    )
    return {
        (fit, part): parts[fit, part].completed(total, previous.get((fit, part)))
        for fit, part, total in totals
    }


def _build_results(
    parts: Mapping[tuple[int, int], SummaryPart],
    completed: Mapping[tuple[int, int], Any],
) -> list[Message]:
    return [Message(*key, parts[key].result(state)) for key, state in completed.items()]


def _finalize_passes(
    passes: Sequence[Mapping[tuple[int, int], SummaryPart]],
    numbered: Iterable[tuple[int, Message]],
) -> list[Message]:
    """Reduce each pass's partial sums and return the last pass's results. Input must be ordered by pass index."""
    _prepare_worker()
    states = {}
    for pass_idx, group in groupby(numbered, itemgetter(0)):
        states[pass_idx] = _complete_parts(
            passes[pass_idx], map(itemgetter(1), group), states.pop(pass_idx - 1, {})
        )
    return _build_results(passes[-1], states.get(len(passes) - 1, {}))


def _rescore_block(
    shared: SharedBlock, scorers: Mapping[int, Callable[[Block], np.ndarray]]
) -> SharedBlock:
    return SharedBlock(
        shared.rows,
        {fit: scorers[fit](block) for fit, block in shared.seen_by(scorers)},
    )


def _downcast_sums(sums: Sums) -> Sums:
    fits_32_bits = (
        sums.figures.dtype == np.int64 and np.abs(sums.figures).max(initial=0) < 2**31
    )
    return Sums(
        sums.cells.astype(np.int32),
        sums.figures.astype(np.int32) if fits_32_bits else sums.figures,
    )


def _compress_message(parcel: Message) -> Message:
    """Compress sums losslessly. Cell deltas and most statistics are small, so zigzag encoding zeroes the high bytes."""
    cells, stats = parcel.payload
    stats = stats + np.int64(0)
    words = np.vstack([np.diff(cells, prepend=0), stats.view(np.int64)]).ravel()
    zigzag = (words << 1) ^ (words >> 63)
    byte_planes = zigzag.view(np.uint8).reshape(-1, 8).T.copy()
    return parcel._replace(
        payload=_Compressed.of((byte_planes, len(stats), stats.dtype))
    )


def _expanded(parcel: Message) -> Message:
    byte_planes, n_stats, dtype = parcel.payload.restored()
    zigzag = np.stack(byte_planes, axis=1).view(np.uint64).reshape(1 + n_stats, -1)
    words = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
    return parcel._replace(payload=Sums(np.cumsum(words[0]), words[1:].view(dtype)))


def _persist_blocks(blocks: RDD) -> RDD:
    """Persist deserialized: blocks are already pickled, and a serialized level adds compression overhead per pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


@cache
def _prepare_worker() -> None:
    """Exclude loaded libraries from the GC that reused workers run after every task, halving a short pass's runtime."""
    gc.freeze()
