"""Sending a batch of binned rows down many trees at once, inside a task.

The top levels of each tree are evaluated with bit masks, after Lucchese et al., "QuickScorer" (SIGIR 2015): one bit
stands for each exit, a test that sends a row right clears the exits to its left, and the lowest bit left is the exit
taken. The masks of all tests on one feature are combined per bin beforehand, so a row costs one table look-up per
feature instead of one branch per node. Any deeper levels are walked step by step.
"""

import operator
from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np

BITMASK_LEVELS = 6
MAX_MASK_CELLS = 2**24
# Rows are routed in slices of about this many (row, tree) pairs, which keeps the work inside the CPU cache.
PAIRS_PER_SLICE = 2**16


class Forest(NamedTuple):
    """Trees as parallel node arrays. A row goes left if its bin is below `cut`; a leaf has `left` of -1."""

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def depths(self) -> np.ndarray:
        """The number of splits on each tree's longest path."""
        depths = np.zeros(len(self.roots), int)
        nodes = self.roots
        trees = np.arange(len(self.roots))
        while len(nodes):
            splits = nodes[self.left[nodes] >= 0]
            trees = trees[self.left[nodes] >= 0]
            depths[trees] += 1
            nodes = np.concatenate([self.left[splits], self.right[splits]])
            trees = np.tile(trees, 2)
        return depths


def bin_values(values: np.ndarray, edges: np.ndarray, n_bins: int) -> np.ndarray:
    """For each value the number of edges at or below it. NaN gets the last of the `n_bins` bins."""
    bins = np.searchsorted(edges, values, side="right").astype(
        np.min_scalar_type(n_bins - 1)
    )
    bins[np.isnan(values)] = n_bins - 1
    return bins


class LeafRouter:
    """Finds the leaf that each row reaches in each tree of a forest."""

    def __init__(self, forest: Forest, n_features: int, n_bins: int):
        self._forest = forest
        self._missing_bin = n_bins - 1
        self._is_split = forest.left >= 0
        # A leaf stands in for both of its children, which pads the top of every tree to a perfect binary tree.
        self._children = np.arange(len(forest.left)).repeat(2).reshape(-1, 2)
        np.copyto(self._children.T, (forest.left, forest.right), where=self._is_split)

        n_trees = len(forest.roots)
        max_levels = (
            BITMASK_LEVELS if n_features * n_bins * n_trees <= MAX_MASK_CELLS else 0
        )
        levels = [forest.roots[:, None]]
        while len(levels) <= max_levels and self._is_split.take(levels[-1]).any():
            levels.append(self._children.take(levels[-1], axis=0).reshape(n_trees, -1))
        exits = levels.pop()
        self._exits = exits.ravel()
        self._first_exit = np.arange(n_trees) * exits.shape[1] - 1
        self._is_deeper = bool(self._is_split.take(exits).any())
        self._word = np.min_scalar_type(2 ** exits.shape[1] - 1)
        self._masks = self._build_masks(levels, n_features, n_bins) if levels else []

    def look_up(
        self, bins: np.ndarray, per_node: np.ndarray | None = None
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """For slices of the rows of `bins` (features x rows): the leaves reached, or `per_node` there, by tree."""
        n_rows = bins.shape[1]
        step = max(1, PAIRS_PER_SLICE // max(1, len(self._first_exit)))
        per_exit = (
            self._exits
            if per_node is None or self._is_deeper
            else per_node[self._exits]
        )
        for start in range(0, n_rows, step):
            rows = slice(start, min(start + step, n_rows))
            found = gather(per_exit, self._exits_taken(bins[:, rows]))
            if self._is_deeper:
                self._descend(found, bins[:, rows])
                found = found if per_node is None else gather(per_node, found)
            yield rows, found

    def _build_masks(
        self, levels: list[np.ndarray], n_features: int, n_bins: int
    ) -> list[tuple[int, np.ndarray]]:
        """For each tested feature, the exits that stay open for each of its bins, as bins x trees."""
        forest = self._forest
        nodes = np.concatenate(levels, axis=1)
        tree, place = np.divmod(
            np.flatnonzero(self._is_split.take(nodes)), nodes.shape[1]
        )
        split = nodes[tree, place]
        cleared = _right_branch_masks(len(levels)).take(place)
        feature = forest.feature.take(split).astype(np.intp)
        goes_right = ~forest.missing_left.take(split)
        masks = np.full(
            (n_features, n_bins, len(nodes)), np.iinfo(self._word).max, self._word
        )
        first_bin = feature * masks[0].size + tree
        np.bitwise_and.at(
            masks.ravel(),
            first_bin + forest.cut.take(split).astype(np.intp) * len(nodes),
            cleared,
        )
        np.bitwise_and.accumulate(masks[:, :-1], axis=1, out=masks[:, :-1])
        np.bitwise_and.at(
            masks.ravel(),
            first_bin[goes_right] + self._missing_bin * len(nodes),
            cleared[goes_right],
        )
        return [
            (tested, masks[tested]) for tested in np.flatnonzero(np.bincount(feature))
        ]

    def _exits_taken(self, bins: np.ndarray) -> np.ndarray:
        per_feature = (
            masks.take(bins[feature], axis=0) for feature, masks in self._masks
        )
        shape = bins.shape[1], len(self._first_exit)
        still_open = (
            reduce(operator.iand, per_feature)
            if self._masks
            else np.ones(shape, self._word)
        )
        still_open ^= still_open - 1
        return np.bitwise_count(still_open) + self._first_exit

    def _descend(self, nodes: np.ndarray, bins: np.ndarray) -> None:
        """Move `nodes` (rows x trees) down to leaves, in place."""
        reached = nodes.ravel()
        # Each row holds its bins twice, with missing values first above and then below every cut.
        values = np.concatenate([bins, bins * (bins != self._missing_bin)]).T.astype(
            self._forest.cut.dtype, order="C"
        )
        tested = self._forest.feature + self._forest.missing_left * len(bins)
        moving = np.flatnonzero(gather(self._is_split, reached))
        while len(moving):
            split = gather(reached, moving)
            value = gather(
                values,
                moving // nodes.shape[1] * values.shape[1] + gather(tested, split),
            )
            reached[moving] = child = gather(
                self._children,
                split + split + (value >= gather(self._forest.cut, split)),
            )
            moving = moving.compress(gather(self._is_split, child))


class ColumnarTreeEvaluator:
    """`per_node` at the leaf that each row reaches in one tree. For a small tree and many rows, this beats a Router.

    Every split compares a whole column of bins, and chooses by that between the outcomes of its two sides. Splits below
    which all leaves have the same value are left out.
    """

    def __init__(self, forest: Forest, root: int, n_bins: int, per_node: np.ndarray):
        self._missing_bin = n_bins - 1
        self._steps: list[tuple[int, int, bool, int, int]] = []
        nodes = [root]
        for node in nodes:
            if forest.left.item(node) >= 0:
                nodes += forest.left.item(node), forest.right.item(node)
        # An outcome is the number of a step, or the complement of the number of a value.
        outcomes, values = {}, {}
        for node in reversed(nodes):
            if forest.left.item(node) < 0:
                outcomes[node] = ~values.setdefault(per_node.item(node), len(values))
                continue
            left = outcomes.pop(forest.left.item(node))
            right = outcomes.pop(forest.right.item(node))
            outcomes[node] = left if left == right else len(self._steps)
            if left != right:
                test = (
                    forest.feature.item(node),
                    forest.cut.item(node),
                    forest.missing_left.item(node),
                )
                self._steps.append((*test, left, right))
        self._outcome = outcomes[root]
        self._values = np.array(list(values), per_node.dtype)
        numbers = np.arange(len(values), dtype=np.min_scalar_type(len(values)))[:, None]
        self._leaves = {~place: number for place, number in enumerate(numbers)}
        self.n_nodes = 2 * len(self._steps) + 1

    def look_up(self, bins: np.ndarray) -> np.ndarray:
        reached = dict(self._leaves)
        for step, (feature, cut, missing_left, left, right) in enumerate(self._steps):
            values = bins[feature]
            goes_right = values >= cut
            if missing_left:
                goes_right &= values != self._missing_bin
            left = reached[left] if left < 0 else reached.pop(left)
            right = reached[right] if right < 0 else reached.pop(right)
            reached[step] = chosen = (right - left) * goes_right.view(np.uint8)
            chosen += left
        return np.broadcast_to(
            gather(self._values, reached[self._outcome]), bins.shape[1]
        )


def gather(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """`values.flat[positions]` for positions that are known to be valid, in half the time of checked indexing."""
    return values.take(positions, mode="wrap")


def softmax(scores: np.ndarray, axis: int) -> np.ndarray:
    weights = np.subtract(scores, scores.max(axis=axis, keepdims=True), dtype=float)
    np.exp(weights, out=weights)
    weights /= weights.sum(axis=axis, keepdims=True)
    return weights


@cache
def _right_branch_masks(n_levels: int) -> np.ndarray:
    """For each split of a perfect tree, level by level: the exits that a row can still take after going right."""
    n_exits = 2**n_levels
    spans = (n_exits >> level for level in range(n_levels))
    left_exits = [
        (2 ** (span // 2) - 1) << first
        for span in spans
        for first in range(0, n_exits, span)
    ]
    return ~np.array(left_exits, np.min_scalar_type(2**n_exits - 1))
