"""Word shingling. Texts are split on ASCII whitespace, and only A to Z are lower-cased.

A text's shingle set contains its distinct sequences of `n_words` consecutive words. A shorter text has a single shingle
of all its words, and a text without words has none.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from larder.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    pack_binary_array,
    run_starts,
)

_POSITION_FACTOR = np.uint64(0xD6E8FEB86659FD93)


class JaccardThreshold(NamedTuple):
    """A minimum Jaccard similarity of `percent` / 100 between sets of `n_words`-word shingles."""

    n_words: int
    percent: int

    def is_reached(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def shingle_hashes(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = _EncodedWords(texts, n_words)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    padded = np.append(np.uint64(0), word_hashes).take(words.codes)
    hashes = np.zeros(len(padded) - n_words, np.uint64)
    for shift in range(n_words):
        hashes *= _POSITION_FACTOR
        hashes += padded[shift : shift + len(hashes)]
    return words.sets_of(mix64(hashes))


def shingle_codes(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Dictionary-encode each text's distinct shingles. Codes are collision-free but only comparable within one call."""
    words = _EncodedWords(texts, n_words)
    windows = np.lib.stride_tricks.sliding_window_view(words.codes, n_words).ravel()
    return words.sets_of(
        pack_binary_array(windows, np.arange(0, len(windows) + 1, n_words))
        .dictionary_encode()
        .indices.to_numpy()
    )


class _EncodedWords:
    """Dictionary-encoded words: `codes` holds 1-based indices into `distinct`, with `n_words` zeros after each text."""

    def __init__(self, texts: pa.Array, n_words: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        self.distinct = encoded.dictionary
        indices = encoded.indices.to_numpy()
        is_word = pc.binary_length(self.distinct).to_numpy().astype(bool).take(indices)
        lengths = np.diff(
            lengths_to_offsets(is_word)[
                lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
            ]
        )
        self._starts = lengths_to_offsets(lengths + n_words)
        self._counts = np.maximum(lengths - n_words + 1, lengths > 0)
        self.codes = np.zeros(self._starts[-1] + n_words, np.int32)
        self.codes[expand_ranges(self._starts[:-1], lengths)] = indices[is_word] + 1

    def sets_of(self, values_by_position: np.ndarray) -> list[np.ndarray]:
        """Return the sorted distinct values at each text's shingle start positions."""
        spans = zip(self._starts.tolist(), self._counts.tolist())
        sorted_values = (
            np.sort(values_by_position[start : start + count]) for start, count in spans
        )
        return [values[run_starts(values)] for values in sorted_values]
