"""Extract hashed character n-grams from a batch of texts as a sparse matrix."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import SLICE_ROWS, run_starts, unpack_binary_array

# The row index and the feature index are packed into one 32-bit sort key.
MAX_FEATURE_BITS = 32 - (SLICE_ROWS - 1).bit_length()
_CHARS_AT_ONCE = 2**19
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row r spans `offsets[r]` to `offsets[r + 1]` in `features` (column indices) and `values`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to sublinear term frequency times `idf`, and L2-normalise each row."""
        weighted = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(self._row_sums(weighted * weighted))
        return SparseRows(
            self.offsets,
            self.features,
            weighted / self.per_value(np.where(norms > 0, norms, 1)),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by each weight vector, returning one column per vector."""
        return np.stack(
            [self._row_sums(vector[self.features] * self.values) for vector in weights],
            axis=1,
        )

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        return np.repeat(per_row, np.diff(self.offsets), axis=0)

    def _row_sums(self, terms: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1, terms.dtype)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(terms, self.offsets[:-1][non_empty])
        return sums


def count_ngrams(texts: pa.Array, max_order: int, feature_bits: int) -> SparseRows:
    """Count the n-grams of up to `max_order` characters within the lower-cased words of each text.

    A word is a run of letters and marks, padded with a space at each end. Long texts are chunked, not truncated.
    """
    padded = pc.binary_join_element_wise(" ", texts, " ", "")
    code_points = np.frombuffer(
        (unpack_binary_array(padded)[0].tobytes().decode() + " " * max_order).encode(
            "utf-32-le"
        ),
        np.uint32,
    )
    letters = _build_lowercase_table().take(code_points)
    row_keys = np.arange(len(texts), dtype=np.uint32) << feature_bits
    rows = np.repeat(row_keys, pc.utf8_length(padded).to_numpy())

    keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for offset in range(0, len(rows), _CHARS_AT_ONCE):
        chunk_keys = _ngram_keys(
            letters[offset:],
            rows[offset : offset + _CHARS_AT_ONCE],
            max_order,
            feature_bits,
        )
        chunk_keys.sort()
        starts = run_starts(chunk_keys)
        keys = np.append(keys, chunk_keys[starts])
        counts = np.append(counts, np.diff(starts, append=len(chunk_keys)))
        if offset:
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, counts)
    features = keys & (2**feature_bits - 1)
    is_valid = features > 0
    offsets = np.append(
        np.searchsorted(keys[is_valid], row_keys), np.count_nonzero(is_valid)
    )
    return SparseRows(
        offsets, features[is_valid].astype(np.intp), counts[is_valid].astype(np.float32)
    )


def _ngram_keys(
    letters: np.ndarray, rows: np.ndarray, max_order: int, feature_bits: int
) -> np.ndarray:
    """Return a packed (row, feature) key for each n-gram. N-grams that are blank or span two words get feature 0."""
    n = len(rows)
    keys = np.empty((max_order, n), np.uint32)
    hashes = np.full(n, _HASH_FACTOR)
    is_letter = letters[: n + max_order] > 0
    for order in range(max_order):
        hashes ^= letters[order : order + n]
        hashes *= _HASH_FACTOR
        if order < 2:
            in_word = is_letter[:n] | is_letter[order : order + n]
        else:
            in_word = np.logical_and.reduce(
                [is_letter[offset : offset + n] for offset in range(1, order)]
            )
        np.bitwise_or((hashes >> (32 - feature_bits)) * in_word, rows, out=keys[order])
    return keys.ravel()


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lower-case form, or to 0 if it is not a letter or mark."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0 for c in chars),
        np.uint32,
    )
