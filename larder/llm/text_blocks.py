"""Store a block of documents as one byte array and group its fixed-length windows by anchor.

A window's anchor is the minimum hash of its half-length substrings (winnowing, Schleimer et al. 2003). Equal windows
have equal anchors, and adjacent windows usually share one, so they can be counted and shuffled together as one piece.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from larder.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    run_starts,
    unpack_binary_array,
)
from larder.llm.suffix_sort import PrefixHashes

# `count` consecutive windows from `start`, with their partition key (`anchor`) and content hash (`digest`).
PIECE_DTYPE = np.dtype(
    [("start", "i8"), ("count", "i8"), ("anchor", "u8"), ("digest", "u8")]
)
# Windows hashed per step, and windows per chunk of pieces held in memory. Both apply even within a very long document.
STEP_WINDOWS = 2**15
STRETCH_WINDOWS = 6 * 2**20
_POSITIONS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SharedAnchors:
    """The sorted anchors of a block that occur more than once in the corpus, with a flag for hot (frequent) anchors."""

    anchors: np.ndarray
    is_hot: np.ndarray


class TextBlock:
    """Documents concatenated in id order, so that a window's first occurrence is in the earliest document.

    A row with null text marks the document with the same `doc_id` and `row_key` as a duplicate of an earlier one.
    """

    def __init__(self, docs: pa.Table, window: int, n_buckets: int):
        duplicate_keys = set(_keys(docs.filter(docs["text"].is_null())))
        docs = docs.filter(docs["text"].is_valid()).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.is_later_copy = np.array(
            [key in duplicate_keys for key in _keys(docs)], bool
        )
        self.doc_ids = docs["doc_id"]
        self.data, self.offsets = unpack_binary_array(docs["text"])
        self._window, self._n_buckets = window, n_buckets
        self._ids = self.doc_ids.fill_null(0).to_numpy()

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[self.row_at(positions)]

    def windows_of(self, is_selected: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where a window starts in one of the selected documents."""
        sizes = np.diff(self.offsets)
        n_windows = np.maximum(sizes - self._window + 1, 0) * is_selected
        return alternating_mask(
            np.stack([n_windows, sizes - n_windows], axis=1).ravel()
        )

    def pieces(self, shared: SharedAnchors | None = None) -> Iterator[np.ndarray]:
        """Yield the pieces of each chunk of the block. An anchor's upper 32 bits are its bucket id.

        If `shared` is given, only pieces with those anchors are included. Each window with a hot anchor becomes its
        own piece and is partitioned by its content hash.
        """
        is_window = self.windows_of(
            self.doc_ids.is_valid().to_numpy() & ~self.is_later_copy
        )
        end = len(self.data) - self._window + 1
        for chunk_start in range(0, end, STRETCH_WINDOWS):
            steps = range(
                chunk_start, min(chunk_start + STRETCH_WINDOWS, end), STEP_WINDOWS
            )
            yield np.concatenate(
                [
                    self._step(
                        pos, is_window[pos : min(pos + STEP_WINDOWS, end)], shared
                    )
                    for pos in steps
                ]
            )

    def bytes_of(self, pieces: np.ndarray) -> np.ndarray:
        """Return the concatenated bytes of the pieces."""
        sizes = pieces["count"] + self._window - 1
        parts = [
            self.data[expand_ranges(pieces["start"][batch], sizes[batch])]
            for batch in bounded_slices(sizes)
        ]
        return np.concatenate([self.data[:0], *parts])

    def first_copies(self, pieces: np.ndarray) -> np.ndarray:
        """Map each piece to the index of an earlier byte-identical piece, or to its own index if none is found."""
        _, first_indices, group_ids = np.unique(
            pieces["digest"], return_index=True, return_inverse=True
        )
        candidates = first_indices[group_ids]
        sources = np.arange(len(pieces))
        copies = np.flatnonzero(
            (candidates != sources) & (pieces["count"][candidates] == pieces["count"])
        )
        sizes = pieces["count"][copies] + self._window - 1
        for batch in bounded_slices(sizes):
            bytes_match = self.bytes_of(pieces[copies[batch]]) == self.bytes_of(
                pieces[candidates[copies[batch]]]
            )
            confirmed = copies[batch][
                np.logical_and.reduceat(
                    bytes_match, lengths_to_offsets(sizes[batch])[:-1]
                )
            ]
            sources[confirmed] = candidates[confirmed]
        return sources

    def _step(
        self, offset: int, is_window: np.ndarray, shared: SharedAnchors | None
    ) -> np.ndarray:
        hashes = PrefixHashes(
            self.data[offset : offset + len(is_window) + self._window - 1]
        )
        half_window = self._window // 2
        min_hashes = (
            _sliding_minimum(hashes.of_all(half_window), self._window - half_window + 1)
            | 1
        ) * is_window
        starts = run_starts(min_hashes)
        is_valid = is_window[starts]
        starts, counts = (
            starts[is_valid],
            np.diff(starts, append=len(min_hashes))[is_valid],
        )
        anchors = mix64(min_hashes[starts]) % np.uint64(self._n_buckets << 32)
        is_hot = np.zeros(len(starts), bool)
        if shared is not None:
            indices = np.minimum(
                np.searchsorted(shared.anchors, anchors), len(shared.anchors) - 1
            )
            n_pieces = np.where(shared.is_hot[indices], counts, 1) * (
                shared.anchors[indices] == anchors
            )
            is_hot = np.repeat(shared.is_hot[indices], n_pieces)
            anchors = np.repeat(anchors, n_pieces)
            starts = expand_ranges(starts, n_pieces)
            counts = np.where(is_hot, 1, np.repeat(counts, n_pieces))
        digests = hashes.of(starts, counts + self._window - 1) + counts.astype(
            np.uint64
        )
        return to_structured_array(
            PIECE_DTYPE,
            offset + starts,
            counts,
            np.where(is_hot, digests, anchors),
            digests,
        )


def to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array of values per field."""
    result = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        result[name] = values
    return result


def alternating_mask(lengths: np.ndarray) -> np.ndarray:
    """Build a boolean mask of alternating runs with the given lengths, starting with true."""
    return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)


def bounded_slices(lengths: np.ndarray) -> Iterator[slice]:
    """Split a list of ranges into consecutive slices, each small enough to expand into individual positions."""
    starts = run_starts(lengths_to_offsets(lengths)[:-1] // _POSITIONS_PER_BATCH)
    return map(slice, starts, [*starts[1:], len(lengths)])


def _keys(rows: pa.Table) -> Iterator[tuple]:
    return zip(rows["doc_id"].to_pylist(), rows["row_key"].to_pylist())


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values
