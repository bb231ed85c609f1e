"""Exact set comparisons within a tile: a bounded build side (hosts) and an unbounded, streamed probe side (visitors)."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from larder.llm.arrays import lengths_to_offsets, run_starts, slice_batches
from larder.llm.shingles import JaccardThreshold, shingle_codes


class Match(NamedTuple):
    """The matches of one shingle set within a tile.

    `own` holds the set's label and copy count. `hosts` holds the same values for the preceding build-side sets, one
    column per set. `linked` holds the indices of the columns that match.
    """

    tile: int
    own: np.ndarray
    hosts: np.ndarray
    linked: np.ndarray


def matches_by_tile(
    batches: Iterable[pa.RecordBatch], similarity: JaccardThreshold
) -> Iterator[Iterator[Match]]:
    """Return the matches grouped by tile.

    Rows must have `tile`, `is_visitor`, `asks`, `label`, `copies` and `text` columns, and be sorted by the first two.
    """
    return (
        group
        for _, group in groupby(_iter_matches(batches, similarity), attrgetter("tile"))
    )


def merge_labels(matches: Iterable[Match]) -> Iterable[tuple[int, int]]:
    """Run union-find on one tile's matches and pair each non-root label with the smallest label in its component."""
    parents, roots = {}, np.empty(0, np.int64)

    def find_root(label: int) -> int:
        while label in parents:
            label = parents[label]
        return label

    for _, probe, build, matched in matches:
        roots = np.append(
            roots,
            np.fromiter(map(find_root, build[0, len(roots) :].tolist()), np.int64),
        )
        min_root, *other_roots = sorted(
            {find_root(int(probe[0])), *roots[matched].tolist()}
        )
        for label in other_roots:
            parents[label] = roots[roots == label] = min_root
    return [(label, find_root(label)) for label in parents]


def count_links(matches: Iterable[Match]) -> Iterator[tuple[int, int]]:
    """Yield (label, count) pairs, summing the copies of the sets that each label matches within one tile."""
    labels, totals = np.empty((2, 0), np.int64)
    for _, (label, copies), (labels, build_copies), matched in matches:
        totals = np.append(totals, np.zeros(len(labels) - len(totals), np.int64))
        totals[matched] += copies
        yield label, build_copies[matched].sum()
    yield from zip(labels, totals)


def _iter_matches(
    batches: Iterable[pa.RecordBatch], similarity: JaccardThreshold
) -> Iterator[Match]:
    """Compare each row flagged `asks` with the preceding build-side rows of its tile and yield the matches.

    Shingle codes are only valid within one slice, so the build side of an unfinished tile carries over to the next.
    """
    carryover = []
    for new_rows in slice_batches(batches, "text"):
        batch = pa.concat_batches([*carryover, new_rows])
        tiles, is_visitor, should_probe = (
            batch[name].to_numpy(False) for name in ("tile", "is_visitor", "asks")
        )
        fields = np.stack([batch["label"].to_numpy(), batch["copies"].to_numpy()])
        sets = shingle_codes(batch["text"], similarity.n_words)
        codes = np.concatenate(sets, dtype=np.intp)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        in_probe = np.zeros(codes.max() + 1, np.int32)
        starts = run_starts(tiles)

        for start, end in zip(starts, [*starts[1:], len(batch)]):
            build_end = end - np.count_nonzero(is_visitor[start:end])
            for row in filter(
                should_probe.__getitem__,
                range(max(start + 1, len(batch) - len(new_rows)), end),
            ):
                build = slice(start, min(row, build_end))
                in_probe[sets[row]] = 1
                shared = in_probe.take(codes[offsets[start] : offsets[build.stop]])
                in_probe[sets[row]] = 0
                overlaps = np.add.reduceat(
                    shared, offsets[build] - offsets[start], dtype=np.int32
                ).astype(np.int64)
                if len(
                    matched := np.flatnonzero(
                        similarity.is_reached(overlaps, sizes[build], sizes[row])
                    )
                ):
                    yield Match(tiles[row], fields[:, row], fields[:, build], matched)
        carryover = [batch.slice(start, build_end - start)]
