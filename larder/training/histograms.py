"""Gradient histogram aggregation and split finding for a fit's open nodes in one pass over the data.

Follows Chen and Guestrin (KDD 2016). Gradients and hessians are summed as fixed-point integers, so the totals and the
resulting trees do not depend on partitioning or row order. As in Panda et al., "PLANET" (VLDB 2009), the rows of a
small node are shuffled to a single task, which builds the node's entire subtree without further passes.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from larder.models.routing import (
    ColumnarTreeEvaluator,
    Forest,
    LeafRouter,
    gather,
    softmax,
)
from larder.training.blocks import Block, Rows, Sums
from larder.training.params import BoostingParams

# Gradients and hessians are quantized to units of 1 / FIXED_POINT_SCALE. Within a block, both are packed into one
# int64. The hessian takes the low bits, where BLOCK_ROWS values of at most FIXED_POINT_SCALE / 2 cannot overflow.
FIXED_POINT_SCALE = 2**16
HESSIAN_BITS = 31
MIN_GAIN = 1e-6
# Columnar tree traversal requires at least this many rows per block and at most this many nodes per tree on average.
MIN_WALKED_ROWS = 2**13
MAX_TRAVERSED_NODES = 384
# Filter to a tree's active rows up to this fraction. Above it, skip the filter and sum inactive rows into spare cells.
MAX_SELECTED_FRACTION = 0.75
# Gathering rows requires a shuffle, which is only worthwhile with at least this many levels left to grow.
MIN_SUBTREE_LEVELS = 3
# Rows are counted with one comparison per node if the tree has at most this many scanned nodes.
MAX_COMPARED_NODES = 8
# A subtree level is aggregated in a dense array up to this many cells. Larger levels use sparse, sort-based aggregation.
MAX_DENSE_CELLS = 2**22

# A node that may still be split. Node and tree indices are relative to the start of the round. A derived node's
# histogram is computed by subtraction (parent minus sibling) instead of being aggregated from rows.
OPEN_NODE_DTYPE = np.dtype(
    [("node", "i4"), ("tree", "i4"), ("parent", "i4"), ("is_derived", "?")]
)
# A node whose rows are gathered in a single task, together with those of the other nodes in its batch.
SMALL_NODE_DTYPE = np.dtype([("node", "i4"), ("tree", "i4"), ("batch", "i4")])
# The best split of a node. `total` and `left` hold (gradient, hessian) sums, and a `cut` of 0 means no split.
# `n_rows` is only valid on levels whose rows were counted. In a subtree, `children` is the index of the left child's
# record, or 0 if there is none. The right child's record is at `children + 1`.
SPLIT_DTYPE = np.dtype(
    [
        ("total", "f8", 2),
        ("left", "f8", 2),
        ("gain", "f8"),
        ("n_rows", "i8"),
        ("children", "i4"),
        ("feature", "i2"),
        ("cut", "i2"),
        ("missing_left", "?"),
    ]
)


@dataclass
class PendingTrees:
    """Trees not yet included in the stored scores, ordered by round. Only the last round can be unfinished.

    `marks` holds one marker per node, which `evaluate` uses to report the node each row reaches in an unfinished tree.
    """

    forest: Forest
    leaf_values: np.ndarray
    n_finished: int
    n_classes: int
    n_outputs: int
    n_features: int
    n_bins: int
    marks: np.ndarray | None = None

    @cached_property
    def _walks(self) -> list[ColumnarTreeEvaluator]:
        return [
            ColumnarTreeEvaluator(
                self.forest,
                root,
                self.n_bins,
                self.leaf_values if tree < self.n_finished else self.marks,
            )
            for tree, root in enumerate(self.forest.roots.tolist())
        ]

    @cached_property
    def _router(self) -> LeafRouter:
        return LeafRouter(self.forest, self.n_features, self.n_bins)

    def route(self, block: Block) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield row slices with their current scores (classes x rows) and nodes reached (unfinished trees x rows)."""
        for rows, row_nodes in self._router.look_up(block.bins):
            nodes = row_nodes.T.copy()
            scores = (
                np.zeros((self.n_classes, len(row_nodes)))
                if block.scores is None
                else block.scores[:, rows].copy()
            )
            leaf_values = gather(self.leaf_values, nodes[: self.n_finished])
            scores[-self.n_outputs :] += leaf_values.reshape(
                -1, self.n_outputs, len(row_nodes)
            ).sum(axis=0)
            yield rows, scores, nodes[self.n_finished :]

    def evaluate(self, block: Block) -> tuple[np.ndarray, Iterable[np.ndarray]]:
        """Return the block's current scores and, for each unfinished tree, the markers of the nodes its rows reach."""
        n_rows = len(block.labels)
        if n_rows < MIN_WALKED_ROWS or sum(
            evaluator.n_nodes for evaluator in self._walks
        ) > MAX_TRAVERSED_NODES * len(self._walks):
            _, scores, nodes = zip(*self.route(block))
            return np.concatenate(scores, axis=1), map(
                partial(gather, self.marks), np.concatenate(nodes, axis=1)
            )

        scores = block.scores
        if self.n_finished or scores is None:
            scores = np.zeros((self.n_classes, n_rows))
            for tree, evaluator in enumerate(self._walks[: self.n_finished]):
                scores[tree % self.n_outputs - self.n_outputs] += evaluator.look_up(
                    block.bins
                )
            if block.scores is not None:
                scores += block.scores
        return scores, (
            evaluator.look_up(block.bins)
            for evaluator in self._walks[self.n_finished :]
        )

    def scores(self, block: Block) -> np.ndarray:
        return self.evaluate(block)[0]

    def derivatives(
        self, scores: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and hessian of the log loss with respect to each output's score (outputs x rows)."""
        is_true_class = (
            np.arange(self.n_classes - self.n_outputs, self.n_classes)[:, None]
            == labels
        )
        return self.derivatives_at(
            softmax(scores, axis=0)[-self.n_outputs :], is_true_class
        )

    def derivatives_at(
        self, probability: np.ndarray, is_true_class: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return probability - is_true_class, (
            1 if self.n_outputs == 1 else 2
        ) * probability * (1 - probability)


class LevelHistograms(NamedTuple):
    """Histograms for a subset of one level's nodes, aggregated over all rows."""

    nodes: np.ndarray
    sums: Sums

    def slots_of(self, nodes: np.ndarray) -> np.ndarray:
        order = self.nodes.argsort()
        return order[np.searchsorted(self.nodes, nodes, sorter=order)]


class SplitFinder(NamedTuple):
    """Finds the best splits for OPEN_NODE_DTYPE records. Derived nodes come last, in the order of their siblings."""

    nodes: np.ndarray
    n_edges: np.ndarray
    n_bins: int
    params: BoostingParams

    @property
    def n_cells(self) -> int:
        return (
            int(np.count_nonzero(~self.nodes["is_derived"]))
            * self.n_edges.shape[1]
            * self.n_bins
        )

    def completed(
        self, sums: Sums, previous: LevelHistograms | None
    ) -> LevelHistograms:
        parents = self.nodes["parent"][self.nodes["is_derived"]]
        if len(parents):
            cells_per_node = self.n_edges.shape[1] * self.n_bins
            sums = add_sibling_histograms(
                sums,
                previous.sums,
                previous.slots_of(parents),
                cells_per_node,
                self.n_bins,
            )
        return LevelHistograms(self.nodes["node"].copy(), sums)

    def result(self, level: LevelHistograms) -> tuple[np.ndarray, np.ndarray]:
        """Return the node indices and their SPLIT_DTYPE records."""
        splits = find_best_splits(
            level.sums, self.n_edges[self.nodes["tree"]], self.n_bins, self.params
        )
        ends = np.searchsorted(
            level.sums.cells,
            np.arange(1, len(splits) + 1) * self.n_edges.shape[1] * self.n_bins,
        )
        splits["n_rows"] = level.sums.figures[0, ends - 1]
        return level.nodes, splits


class SubtreeBuilder(NamedTuple):
    """Locally grows up to `n_levels` levels from small nodes, finding the same splits as distributed passes would."""

    nodes: np.ndarray
    n_levels: int
    n_edges: np.ndarray
    n_bins: int
    params: BoostingParams

    @property
    def n_groups(self) -> int:
        return len(self.nodes)

    def completed(self, rows: Rows, previous: None) -> np.ndarray:
        trees = self.nodes["tree"]
        slots = np.arange(len(self.nodes))
        n_records = len(self.nodes)
        levels = [np.zeros(n_records, SPLIT_DTYPE)]
        while len(slots):
            splits = find_best_splits(
                self._histograms(rows, len(slots)),
                self.n_edges[trees],
                self.n_bins,
                self.params,
            )
            levels[-1][slots] = splits
            if len(levels) == self.n_levels:
                break
            parents = np.flatnonzero(splits["cut"])
            levels[-1]["children"][slots[parents]] = n_records + 2 * np.arange(
                len(parents)
            )
            n_records += 2 * len(parents)
            levels.append(np.zeros(2 * len(parents), SPLIT_DTYPE))
            levels[-1]["total"] = child_sums = get_child_sums(splits.take(parents))
            slots = np.flatnonzero(child_sums[:, 1] >= 2 * self.params.min_child_weight)
            trees = trees[parents[slots // 2]]
            rows = self._descended(rows, splits, 2 * parents[slots // 2] + slots % 2)
        return concat_splits(levels)

    def result(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node indices, and their SPLIT_DTYPE records followed by those of all their descendants."""
        return self.nodes["node"].copy(), splits

    def _histograms(self, rows: Rows, n_nodes: int) -> Sums:
        cells_per_node = len(rows.bins) * self.n_bins
        offsets = rows.groups * np.intp(cells_per_node)
        n_cells = n_nodes * cells_per_node
        if n_cells <= MAX_DENSE_CELLS:
            packed_sums = np.zeros(n_cells, np.int64)
            for i, bins in enumerate(rows.bins):
                np.add.at(packed_sums[i * self.n_bins :], offsets + bins, rows.figures)
            return _filled(packed_sums, self.n_bins)
        row_cells = (
            offsets + rows.bins + np.arange(0, cells_per_node, self.n_bins)[:, None]
        )
        cells, inverse = np.unique(
            np.append(row_cells, np.arange(0, n_cells, self.n_bins)),
            return_inverse=True,
        )
        packed_sums = np.zeros(len(cells), np.int64)
        np.add.at(
            packed_sums,
            inverse[: row_cells.size],
            np.tile(rows.figures, len(rows.bins)),
        )
        return _unpack_sums(cells, packed_sums)

    def _descended(self, rows: Rows, splits: np.ndarray, children: np.ndarray) -> Rows:
        """Return the rows routed to `children`, grouped by child. Split i has children 2i (left) and 2i + 1 (right)."""
        parents = rows.groups.astype(np.intp)
        n_rows = len(rows.groups)
        bins = gather(
            rows.bins,
            gather(splits["feature"] * np.intp(n_rows), parents) + np.arange(n_rows),
        )
        goes_right = bins >= gather(splits["cut"], parents)
        goes_right &= (bins != self.n_bins - 1) | gather(
            ~splits["missing_left"], parents
        )
        child_to_group = np.full(2 * len(splits), -1)
        child_to_group[children] = np.arange(len(children))
        groups = gather(child_to_group, 2 * parents + goes_right)
        rows = rows._replace(groups=groups)
        return (
            rows
            if len(children) == len(child_to_group)
            else rows.at(np.flatnonzero(groups >= 0))
        )


@dataclass
class NodeHistograms:
    """A request to aggregate histograms (nodes x features x bins) for the open `nodes` and find their best splits.

    `features` lists the candidate features of each tree in the round, and `n_edges` their bin edge counts.
    `row_seeds` has one odd multiplier per tree, applied to each row's random value for subsampling. `node_parts` gives
    each node's partition, in ascending order. If `is_continued` is set, the next request may derive histograms from
    these. A feature's first bin is always emitted, even if empty. `n_edges` ends with a dummy feature without edges,
    whose first bin holds the node's row count as long as the remaining depth, `n_levels`, is enough for it to matter.
    The `small_nodes` are grown through all remaining levels at once.
    """

    trees: PendingTrees
    nodes: np.ndarray
    node_parts: np.ndarray
    features: np.ndarray
    n_edges: np.ndarray
    row_seeds: np.ndarray
    params: BoostingParams
    is_continued: bool
    small_nodes: np.ndarray
    n_levels: int

    @property
    def n_cells(self) -> int:
        return len(self._scanned) * self._node_cells

    @property
    def builds_on_earlier(self) -> bool:
        return bool(self.nodes["is_derived"].any())

    @property
    def parts(self) -> dict[int, SplitFinder]:
        partition_ids, starts = np.unique(self.node_parts, return_index=True)
        return {
            partition_id: SplitFinder(
                nodes, self.n_edges, self.trees.n_bins, self.params
            )
            for partition_id, nodes in zip(
                partition_ids.tolist(), np.split(self.nodes, starts[1:])
            )
        }

    @property
    def gatherings(self) -> list[SubtreeBuilder]:
        nodes = self.small_nodes
        n_edges = self.n_edges[:, :-1]
        batches = (
            np.split(nodes, np.flatnonzero(np.diff(nodes["batch"])) + 1)
            if len(nodes)
            else []
        )
        return [
            SubtreeBuilder(
                batch, self.n_levels, n_edges, self.trees.n_bins, self.params
            )
            for batch in batches
        ]

    def standalone(self) -> "NodeHistograms":
        nodes = self.nodes.copy()
        nodes["is_derived"] = False
        return replace(self, nodes=nodes)

    def divided(self, target_cells: int) -> "NodeHistograms":
        """Partition by tree if parents and children must be co-located, otherwise into about `target_cells` each."""
        if self.builds_on_earlier or self.is_continued:
            nodes = self.nodes[self.nodes["tree"].argsort(kind="stable")]
            return replace(self, nodes=nodes, node_parts=nodes["tree"])
        return replace(
            self,
            node_parts=np.arange(len(self.nodes))
            // max(1, target_cells // self._node_cells),
        )

    def of(self, block: Block | None, row_buffer: list[Rows] | None = None) -> Sums:
        packed_sums = (
            self._packed_sums(block, row_buffer)
            if block
            else np.zeros(self.n_cells, np.int64)
        )
        return _filled(packed_sums, self.trees.n_bins)

    def add_to(self, figures: np.ndarray, block: Block, row_buffer: list[Rows]) -> None:
        packed = self._packed_sums(block, row_buffer)
        figures[0] += packed >> HESSIAN_BITS
        packed &= 2**HESSIAN_BITS - 1
        figures[1] += packed

    @property
    def _node_cells(self) -> int:
        return self.n_edges.shape[1] * self.trees.n_bins

    @cached_property
    def _scanned(self) -> np.ndarray:
        """Indices of the nodes whose histograms are aggregated from rows."""
        return self.nodes["node"][~self.nodes["is_derived"]]

    @cached_property
    def _marked_trees(self) -> PendingTrees:
        """Trees marked with histogram offsets. Unscanned nodes map to `n_cells`, small nodes to the cells after it."""
        first_node = self.trees.forest.roots[self.trees.n_finished]
        n_cells = self.n_cells
        offsets = np.full(len(self.trees.leaf_values), n_cells)
        offsets[first_node + self._scanned] = np.arange(0, n_cells, self._node_cells)
        offsets[first_node + self.small_nodes["node"]] += 1 + np.arange(
            len(self.small_nodes)
        )
        return replace(self.trees, marks=offsets)

    @cached_property
    def _scanned_slots(self) -> list[list[int]]:
        """For each tree, the indices of its nodes in `_scanned`."""
        trees = self.nodes["tree"][~self.nodes["is_derived"]]
        return [
            np.flatnonzero(trees == tree).tolist() for tree in range(len(self.features))
        ]

    def _packed_sums(self, block: Block, row_buffer: list[Rows] | None) -> np.ndarray:
        trees = self.trees
        n_cells = self.n_cells
        n_small = len(self.small_nodes)
        subsample = self.params.subsample
        packed_sums = np.zeros(n_cells + n_small + self._node_cells, np.int64)
        scores, offsets_by_tree = self._marked_trees.evaluate(block)
        probabilities = softmax(scores, axis=0)

        def pack_derivatives(
            tree: int, select: Callable[[np.ndarray], np.ndarray]
        ) -> np.ndarray:
            class_code = trees.n_classes - trees.n_outputs + tree
            gradient, hessian = trees.derivatives_at(
                select(probabilities[class_code]), select(block.labels) == class_code
            )
            return (
                np.rint(gradient * FIXED_POINT_SCALE) * 2**HESSIAN_BITS
                + np.ceil(hessian * FIXED_POINT_SCALE)
            ).astype(np.int64)

        small_node_trees = (
            set(self.small_nodes["tree"].tolist()) if row_buffer is not None else ()
        )
        for tree, (offsets, slots) in enumerate(
            zip(offsets_by_tree, self._scanned_slots)
        ):
            features, is_active = self.features[tree].tolist(), offsets < n_cells
            if subsample < 1:
                is_sampled = self.row_seeds[tree] * block.draws < int(subsample * 2**32)
                is_active &= is_sampled
            if tree in small_node_trees:
                is_small = offsets > n_cells
                select_small = partial(
                    gather,
                    positions=np.flatnonzero(
                        is_small & is_sampled if subsample < 1 else is_small
                    ),
                )
                groups = (select_small(offsets) - (n_cells + 1)).astype(
                    np.min_scalar_type(n_small)
                )
                bins = np.stack(
                    [select_small(block.bins[feature]) for feature in features]
                )
                row_buffer.append(
                    Rows(groups, bins, pack_derivatives(tree, select_small))
                )
            if not slots:
                continue
            if np.count_nonzero(is_active) > MAX_SELECTED_FRACTION * len(is_active):
                select_active = np.asarray
                offsets = (
                    np.maximum(offsets, ~is_active * n_cells)
                    if subsample < 1
                    else offsets
                )
            else:
                select_active = partial(gather, positions=np.flatnonzero(is_active))
            offsets = select_active(offsets)
            packed = pack_derivatives(tree, select_active)
            for i, feature in enumerate(features):
                np.add.at(
                    packed_sums[i * trees.n_bins :],
                    offsets + select_active(block.bins[feature]),
                    packed,
                )
            if self.n_levels > MIN_SUBTREE_LEVELS:
                self._count_rows(
                    packed_sums[len(features) * trees.n_bins :], offsets, slots
                )
        return packed_sums[:n_cells]

    def _count_rows(
        self, counts: np.ndarray, offsets: np.ndarray, slots: list[int]
    ) -> None:
        if len(slots) > MAX_COMPARED_NODES:
            np.add.at(counts, offsets, np.full(len(offsets), 1 << HESSIAN_BITS))
            return
        for offset in (slot * self._node_cells for slot in slots):
            counts[offset] = np.count_nonzero(offsets == offset) << HESSIAN_BITS


def _filled(packed_sums: np.ndarray, n_bins: int) -> Sums:
    keep_mask = packed_sums != 0
    keep_mask[::n_bins] = True
    cells = np.flatnonzero(keep_mask)
    return _unpack_sums(cells, gather(packed_sums, cells))


def _unpack_sums(cells: np.ndarray, packed: np.ndarray) -> Sums:
    return Sums(
        cells, np.stack([packed >> HESSIAN_BITS, packed & (2**HESSIAN_BITS - 1)])
    )


def get_child_sums(splits: np.ndarray) -> np.ndarray:
    """Return the gradient and hessian sums of each split's children, left child first."""
    return np.stack([splits["left"], splits["total"] - splits["left"]], axis=1).reshape(
        -1, 2
    )


def concat_splits(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate SPLIT_DTYPE arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(SPLIT_DTYPE)


def add_sibling_histograms(
    scanned: Sums,
    parents: Sums,
    parent_slots: np.ndarray,
    cells_per_node: int,
    n_bins: int,
) -> Sums:
    """Return the `scanned` histograms followed by their siblings', each computed as parent minus scanned node.

    `parent_slots` gives the index in `parents` of each scanned node's parent, in ascending order.
    """
    starts, ends = np.searchsorted(
        parents.cells,
        [parent_slots * cells_per_node, (parent_slots + 1) * cells_per_node],
    )
    sizes = ends - starts
    indices = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
    cells = gather(parents.cells, indices) + np.repeat(
        (np.arange(len(sizes)) - parent_slots) * cells_per_node, sizes
    )
    cell_to_idx = np.empty(len(sizes) * cells_per_node, np.int32)
    cell_to_idx[cells] = np.arange(len(cells), dtype=np.int32)
    sibling_sums = parents.figures.take(indices, axis=1)
    scanned_idx = gather(cell_to_idx, scanned.cells).astype(np.intp)
    for totals, scanned_sums in zip(sibling_sums, scanned.figures):
        np.subtract.at(totals, scanned_idx, scanned_sums)
    keep_mask = (sibling_sums[0] | sibling_sums[1]) != 0
    keep_mask[cell_to_idx[::n_bins]] = True
    keep_idx = np.flatnonzero(keep_mask)
    return Sums.joined(
        [
            scanned,
            Sums(
                gather(cells, keep_idx) + len(cell_to_idx),
                sibling_sums.take(keep_idx, axis=1),
            ),
        ]
    )


def find_best_splits(
    histograms: Sums, n_edges: np.ndarray, n_bins: int, params: BoostingParams
) -> np.ndarray:
    """Return the highest-gain split for each node. Its `feature` is a column index into `n_edges` (nodes x features).

    A feature's last bin holds the missing values, which are tried on both sides. If a node has none, they default to
    the child with the larger hessian sum. Ties are broken by the first feature, then the lowest cut.
    """
    cells, bin_sums = histograms
    bounds = np.searchsorted(cells, np.arange(n_edges.size + 1) * n_bins)
    first_idx = bounds[:-1]
    last_idx = bounds[1:] - 1
    sizes = np.diff(bounds)
    node_bounds = bounds[:: n_edges.shape[1]]
    cumulative_sums = np.cumsum(bin_sums, axis=1)
    preceding_sums = cumulative_sums[:, first_idx] - bin_sums[:, first_idx]
    prefix_sums = (cumulative_sums - np.repeat(preceding_sums, sizes, axis=1)) * (
        1 / FIXED_POINT_SCALE
    )
    missing_sums = (
        bin_sums[:, last_idx]
        * (cells[last_idx] % n_bins == n_bins - 1)
        / FIXED_POINT_SCALE
    )
    is_valid_cut = cells < np.repeat(cells[first_idx] + n_edges.ravel(), sizes)
    min_child_weight = max(params.min_child_weight, 1 / FIXED_POINT_SCALE)
    reg_lambda = max(params.reg_lambda, 1e-12)

    def compute_structure_score(sums: np.ndarray) -> np.ndarray:
        squares = np.square(sums[0])
        return np.divide(squares, sums[1] + reg_lambda, out=squares)

    splits = np.zeros(len(n_edges), SPLIT_DTYPE)
    splits["total"] = (cumulative_sums[:, last_idx] - preceding_sums).T[
        :: n_edges.shape[1]
    ] / FIXED_POINT_SCALE
    total = np.repeat(splits["total"].T, np.diff(node_bounds), axis=1)
    for missing_left in (False, True) if missing_sums.any() else (False,):
        left = (
            prefix_sums + np.repeat(missing_sums, sizes, axis=1) * is_valid_cut
            if missing_left
            else prefix_sums
        )
        right = total - left
        split_scores = compute_structure_score(left) + compute_structure_score(right)
        split_scores *= is_valid_cut & (
            np.minimum(left[1], right[1]) >= min_child_weight
        )
        max_scores = np.maximum.reduceat(split_scores, node_bounds[:-1])
        max_idx = np.flatnonzero(
            split_scores == np.repeat(max_scores, np.diff(node_bounds))
        )
        best_idx = max_idx[np.searchsorted(max_idx, node_bounds[:-1])]
        histogram_idx, last_left_bin = np.divmod(cells[best_idx], n_bins)
        candidates = splits.copy()
        candidates["left"], candidates["gain"] = left[
            :, best_idx
        ].T, max_scores - compute_structure_score(splits["total"].T)
        candidates["feature"], candidates["cut"] = (
            histogram_idx % n_edges.shape[1],
            last_left_bin + 1,
        )
        left_has_more_cover = 2 * candidates["left"][:, 1] > candidates["total"][:, 1]
        candidates["missing_left"] = np.where(
            missing_sums[1, histogram_idx] > 0, missing_left, left_has_more_cover
        )
        improves_gain = candidates["gain"] > np.maximum(splits["gain"], MIN_GAIN)
        splits[improves_gain] = candidates[improves_gain]
    return splits
