"""Signatures that two sets must share if their Jaccard similarity reaches a threshold (Deng et al. 2015).

Similar sets differ in at most H elements, where H depends on their sizes. Tokens are hash-partitioned into segments,
with more segments for larger size bands. A probing set assigns each segment a budget of 0 (skip it), 1 (the subsets
must be equal) or 2 (they may differ by one element). If the budgets sum to H + 1, a set that matches no segment differs
in more than H elements. No such allocation has false negatives, so the one with the fewest candidates is chosen.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from larder.llm.arrays import mix64

# Ratio of the segment count to the largest H + 1 in a band. Fewer segments means larger, more selective ones.
SEGMENTS_PER_DIFFERENCE = 0.8
# Cost of one candidate match, relative to emitting one more signature.
CANDIDATE_COST = 4
_DELETION_SALT = np.uint64(0xA5A5A5A5A5A5A5A5)


class Segments(NamedTuple):
    """A set's partitioning for one size band: each segment's signature and each token's segment index."""

    signatures: np.ndarray
    of_token: np.ndarray


class PigeonholeScheme:
    """Signature scheme for sets of unsigned 64-bit tokens and a Jaccard threshold of `percent` / 100.

    A set is indexed in its own size band, and probes every band that can contain a similar set of equal or smaller size.
    """

    def __init__(self, percent: int):
        self._percent, self._band_starts = percent, [1]
        while self._band_starts[-1] < 2**32:
            self._band_starts.append(
                math.ceil(self._band_starts[-1] * max(1.5, (100 / percent) ** 2))
            )

    def subsets(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment signatures for the set's own band, which are indexed, and for the lower bands it probes."""
        *lower_bands, own_band = (
            self._segments(tokens, band).signatures
            for band in self._probed_bands(len(tokens))
        )
        return own_band.view(np.int64), np.concatenate(
            [own_band[:0], *lower_bands]
        ).view(np.int64)

    def neighbourhood(self, tokens: np.ndarray) -> np.ndarray:
        """Return index entries for the 1-deletion neighbourhood: the set's segments with any one token removed."""
        signatures, segment_ids = self._segments(
            tokens, self._probed_bands(len(tokens))[-1]
        )
        return ((signatures[segment_ids] - tokens) ^ _DELETION_SALT).view(np.int64)

    def probes(
        self, tokens: np.ndarray, match_counts: Mapping[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures to look up in the subset index and in the neighbourhood index.

        `match_counts` gives the number of other sets with each subset. Raising a segment's budget to 2 is estimated to
        double its candidates and costs one signature per token. Probes for an empty subset are chosen last, whatever
        their count: they match a fixed fraction of unrelated sets, so candidates grow quadratically with corpus size.
        """
        subset_probes, neighbourhood_probes = [], []
        for band in self._probed_bands(len(tokens)):
            signatures, segment_ids = self._segments(tokens, band)
            sizes = np.bincount(segment_ids, minlength=len(signatures))
            exact_cost = CANDIDATE_COST * np.array(
                [match_counts.get(key, 0) for key in signatures.view(np.int64).tolist()]
            )
            deletion_cost = np.where(sizes > 1, exact_cost + sizes + 1, np.inf)
            max_match_size = min(len(tokens), self._band_starts[band + 1] - 1)
            max_differences = (
                (len(tokens) + max_match_size)
                * (100 - self._percent)
                // (100 + self._percent)
            )
            is_empty_probe = np.concatenate([sizes == 0, sizes <= 1])
            cheapest = np.lexsort(
                (np.concatenate([exact_cost, deletion_cost]), is_empty_probe)
            )[: max_differences + 1]
            budget = np.bincount(cheapest % len(signatures), minlength=len(signatures))
            subset_probes += [
                signatures[budget > 0],
                (signatures[segment_ids] - tokens)[budget[segment_ids] == 2],
            ]
            neighbourhood_probes.append(signatures[budget == 2] ^ _DELETION_SALT)
        return np.concatenate(subset_probes).view(np.int64), np.concatenate(
            neighbourhood_probes
        ).view(np.int64)

    def _probed_bands(self, size: int) -> range:
        min_match_size = -(-size * self._percent // 100)
        return range(
            bisect_right(self._band_starts, min_match_size) - 1,
            bisect_right(self._band_starts, size),
        )

    def _segments(self, tokens: np.ndarray, band: int) -> Segments:
        """Partition the tokens into the band's segments and compute their signatures.

        A signature is the sum of its tokens plus a constant for the band and segment, so deletion is a subtraction.
        """
        max_differences = (
            (self._band_starts[band + 1] - 1) * (100 - self._percent) // self._percent
        )
        n_segments = math.ceil(SEGMENTS_PER_DIFFERENCE * (max_differences + 1))
        signatures = mix64(
            np.arange(n_segments, dtype=np.uint64) + np.uint64(band + 1 << 40)
        )
        segment_ids = (tokens % np.uint64(n_segments)).astype(np.intp)
        np.add.at(signatures, segment_ids, tokens)
        return Segments(signatures, segment_ids)
