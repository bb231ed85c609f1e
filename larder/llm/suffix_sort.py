"""Suffix sorting with hash-based comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over them finds the longest
common prefix (LCP) of two suffixes, and the next byte orders them, so each merge sort comparison takes logarithmic
time. The final order is verified against the actual bytes; on a hash collision the sort is retried with another base.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from larder.llm.arrays import expand_ranges, mix64, run_starts

HASH_BASES = tuple(int(base) | 1 for base in mix64(np.arange(1, 9, dtype=np.uint64)))
# Suffixes are first partitioned into classes by this many leading bytes, and only compared within a class.
CLASS_BYTES = 16


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of the substrings of a byte array."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASES[0]):
        self.data = data
        powers, self._inverse_powers = _powers(base, 1 << len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length, indexed by start position."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverse_powers[
            : len(self._sums) - length
        ]

    def compare(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Compare suffix pairs on their first `depth` bytes: negative if left < right, zero if equal, else positive."""
        signs = np.zeros(len(left), np.int16)
        mismatches = np.flatnonzero(self.of(left, depth) != self.of(right, depth))
        left = left[mismatches]
        right = right[mismatches]
        lcp = np.zeros(len(mismatches), np.int64)
        for bit in reversed(range(depth.bit_length()) if len(mismatches) else []):
            candidate_lcp = np.minimum(lcp + (1 << bit), depth)
            lcp = np.where(
                self.of(left, candidate_lcp) == self.of(right, candidate_lcp),
                candidate_lcp,
                lcp,
            )
        signs[mismatches] = (
            self.data[left + lcp].astype(np.int16) - self.data[right + lcp]
        )
        return signs


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    class_bytes: int = CLASS_BYTES,
    bases: Sequence[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes at `starts`, and whether each sorted suffix equals its predecessor.

    Only the first `depth` bytes are compared, and each suffix must be at least that long. Every class is contiguous and
    in lexicographic order; with `class_bytes` of 0 there is a single class, and the result is the plain suffix array.
    """
    prefixes = np.ndarray(max(0, len(data) - depth + 1), f"S{depth}", data, strides=1)
    index_bits = len(starts).bit_length()
    for base in bases:
        hashes = PrefixHashes(data, base)
        keys = hashes.of(starts, min(class_bytes, depth)) >> index_bits << index_bits
        keys = np.sort(keys | np.arange(len(starts), dtype=np.uint64))
        order = (keys & (2**index_bits - 1)).astype(np.int64)
        classes = keys >> index_bits

        successors = 1 + np.flatnonzero(classes[1:] == classes[:-1])
        inversions = successors[
            hashes.compare(
                starts[order[successors - 1]], starts[order[successors]], depth
            )
            > 0
        ]
        bounds = np.append(run_starts(classes), len(classes))
        unsorted = np.unique(np.searchsorted(bounds, inversions, "right") - 1)
        _merge_sort(
            order,
            starts,
            bounds[unsorted],
            bounds[unsorted + 1] - bounds[unsorted],
            hashes,
            depth,
        )

        lower = prefixes[starts[order[successors - 1]]]
        upper = prefixes[starts[order[successors]]]
        is_equal = lower == upper
        if (lower[~is_equal] < upper[~is_equal]).all():
            equals_previous = np.zeros(len(starts), bool)
            equals_previous[successors] = is_equal
            return order, equals_previous
    raise RuntimeError("the suffixes collided under every hash base")


def _merge_sort(
    order: np.ndarray,
    starts: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    hashes: PrefixHashes,
    depth: int,
) -> None:
    """Merge sort many segments of `order` in place, bottom up. Runs merge by ranking each suffix in the other run."""
    width = 1
    while (active := sizes > width).any():
        offsets, sizes = offsets[active], sizes[active]
        positions = expand_ranges(offsets, sizes)
        ends = np.repeat(offsets + sizes, sizes)
        index_in_pair = (positions - np.repeat(offsets, sizes)) % (2 * width)
        is_right = index_in_pair >= width
        other_start = np.minimum(
            positions - index_in_pair + np.where(is_right, 0, width), ends
        )
        low = other_start.copy()
        high = np.minimum(other_start + width, ends)
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            signs = hashes.compare(
                starts[order[middle]], starts[order[positions[pending]]], depth
            )
            sorts_after = (signs < 0) | ((signs == 0) & is_right[pending])
            low[pending[sorts_after]] = middle[sorts_after] + 1
            high[pending[~sorts_after]] = middle[~sorts_after]
        order[positions - index_in_pair + index_in_pair % width + low - other_start] = (
            order[positions]
        )
        width *= 2


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return `count` powers of `base`, from exponent 2, and of its modular inverse, from exponent 1."""
    powers, inverse_powers = (
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    return powers * np.uint64(base), inverse_powers
