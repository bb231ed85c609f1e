"""Driver-side tree building for a single fit. Works only with the selected splits, never with training rows."""

from collections.abc import Callable, Generator, Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa

from larder.models.ensemble import TreeEnsemble
from larder.models.routing import Forest
from larder.training.blocks import BLOCK_ROWS
from larder.training.histograms import (
    MIN_SUBTREE_LEVELS,
    OPEN_NODE_DTYPE,
    SMALL_NODE_DTYPE,
    SPLIT_DTYPE,
    NodeHistograms,
    PendingTrees,
    concat_splits,
    get_child_sums,
)
from larder.training.params import BoostingParams

# Leaf values are rounded to multiples of this, so scores are exact regardless of summation order.
LEAF_VALUE_RESOLUTION = 2.0**-26
# Children of a node with at most this many rows are small nodes: their rows use less memory than their subtrees'
# histograms would. Must not exceed the block size, up to which gradients and hessians can be summed without overflow.
MAX_SUBTREE_ROWS = BLOCK_ROWS
# When sizing a pass, each gathered row counts as one histogram cell, plus one per this many features.
FEATURES_PER_CELL = 16

# `left` is the index of the left child, or -1 for a leaf. The right child is at `left + 1`.
NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("feature", "i2"),
        ("cut", "i2"),
        ("missing_left", "?"),
        ("left", "i4"),
        ("leaf_value", "f8"),
        ("gain", "f8"),
        ("cover", "f8"),
    ],
    align=True,
)


class EnsembleBuilder:
    """Builds an ensemble one boosting round at a time, growing the round's trees by at least one level per pass."""

    def __init__(
        self,
        params: BoostingParams,
        feature_names: Sequence[str],
        classes: Sequence[int],
        edges: Sequence[np.ndarray],
        n_bins: int,
    ):
        self.params = params
        self.feature_names = tuple(feature_names)
        self.classes = tuple(classes)
        self.edges = edges
        self.finished_rounds = 0
        self._n_bins = n_bins
        self._n_outputs = 1 if len(classes) == 2 else len(classes)
        self._settled: list[np.ndarray] = []
        self._recent = np.zeros(0, NODE_DTYPE)
        self._row_seeds, self._features = self._draw_samples()
        self._n_edges = np.pad(
            np.array([len(bin_edges) for bin_edges in edges])[self._features],
            ((0, 0), (0, 1)),
        )
        self._node_cells = self._features.shape[1] * n_bins

    @property
    def n_unsettled(self) -> int:
        """Number of finished trees not yet included in the stored scores."""
        return (
            self.finished_rounds * self._n_outputs - int(self._recent["tree"][0])
            if len(self._recent)
            else 0
        )

    def grow_round(
        self, get_max_cells: Callable[[], int]
    ) -> Generator[tuple, list, None]:
        """Grow one boosting round, yielding the arguments for each `scan` and receiving the resulting splits.

        Each scan is limited to about `get_max_cells()` cells. Only the sibling with the lower cover needs scanning; the
        other is derived by histogram subtraction. A level that exceeds the limit is scanned in batches instead. Small
        nodes return complete subtrees, whose splits are buffered until their level is reached, so node numbering is the
        same either way. Node indices are relative to the start of the round because `settle` may run between scans.
        """
        roots = self._add_leaves(
            self.finished_rounds * self._n_outputs + np.arange(self._n_outputs)
        )
        level = np.arange(len(roots))
        to_scan = level
        parents = None
        small_nodes = np.zeros(0, SMALL_NODE_DTYPE)
        splits = np.zeros(len(level), SPLIT_DTYPE)
        split_buffer = np.zeros(0, SPLIT_DTYPE)
        for n_levels in range(self.params.max_depth, 0, -1):
            batch_size = max(1, get_max_cells() // self._node_cells)
            fits_one_pass = len(to_scan) <= batch_size
            while len(to_scan) or len(small_nodes):
                nodes = self._records(to_scan[:batch_size], OPEN_NODE_DTYPE)
                if parents is not None and fits_one_pass:
                    nodes["parent"], nodes["is_derived"][len(parents) :] = (
                        np.tile(parents, 2),
                        True,
                    )
                results = (
                    yield nodes,
                    fits_one_pass and n_levels > 1,
                    small_nodes,
                    n_levels,
                )
                split_buffer = _record_splits(results, splits, split_buffer)
                to_scan = to_scan[batch_size:]
                small_nodes = small_nodes[:0]
            parent_slots, children = self._split(level, splits.take(level))
            if not len(children):
                break
            parents = level[parent_slots]
            level = children
            pairs = children.reshape(2, -1)
            parent_splits = splits.take(parents)
            splits = np.zeros(level.max() + 1, SPLIT_DTYPE)
            is_buffered = parent_splits["children"] > 0
            splits[np.sort(pairs[:, is_buffered], axis=0)] = split_buffer.take(
                parent_splits["children"][is_buffered] + [[0], [1]]
            )
            is_small, small_nodes = self._small_nodes(
                pairs, parent_splits, n_levels - 1, get_max_cells()
            )
            needs_scan = ~(is_buffered | is_small)
            to_scan = pairs[:, needs_scan].ravel()
            parents = parents[needs_scan] if fits_one_pass else None
        self.finished_rounds += 1

    def scan(
        self,
        nodes: np.ndarray,
        is_continued: bool,
        small_nodes: np.ndarray,
        n_levels: int,
    ) -> NodeHistograms:
        round_trees = slice(
            self.finished_rounds * self._n_outputs,
            (self.finished_rounds + 1) * self._n_outputs,
        )
        return NodeHistograms(
            self._as_trees(self._recent),
            nodes,
            node_parts=np.zeros(len(nodes), np.int8),
            features=self._features[round_trees],
            n_edges=self._n_edges[round_trees],
            row_seeds=self._row_seeds[round_trees],
            params=self.params,
            is_continued=is_continued,
            small_nodes=small_nodes,
            n_levels=n_levels,
        )

    def settle(self) -> PendingTrees:
        """Flush and return the newly finished trees. The caller must add their leaf values to the stored scores."""
        is_finished = self._recent["tree"] < self.finished_rounds * self._n_outputs
        self._settled.append(_select_nodes(self._recent, is_finished))
        self._recent = _select_nodes(self._recent, ~is_finished)
        return self._as_trees(self._settled[-1])

    def nodes(self) -> np.ndarray:
        """Return all nodes as NODE_DTYPE records, with parents before their children."""
        chunks = [*self._settled, self._recent]
        sizes = [len(chunk) for chunk in chunks]
        nodes = np.concatenate(chunks)
        nodes["left"] += np.repeat(np.cumsum(sizes) - sizes, sizes) * (
            nodes["left"] >= 0
        )
        return nodes

    def restore(self, nodes: np.ndarray) -> None:
        """Resume from a `nodes()` snapshot taken at the end of a round. The blocks must not have stored scores yet."""
        self._settled, self._recent = [], nodes
        self.finished_rounds = (int(nodes["tree"].max()) + 1) // self._n_outputs

    def model(self) -> TreeEnsemble:
        """Build a model from the rounds trained so far. No round may be in progress."""
        nodes = self.nodes()
        order = np.argsort(nodes["tree"], kind="stable")
        node_no = np.empty(len(nodes), np.int32)
        node_no[order] = np.arange(len(nodes)) - np.searchsorted(
            nodes["tree"][order], nodes["tree"][order]
        )
        thresholds = np.zeros((len(self.edges), self._n_bins))
        for row, edges in zip(thresholds, self.edges):
            row[1 : len(edges) + 1] = edges
        is_split = nodes["left"] >= 0
        columns = {
            "boost_round": nodes["tree"] // self._n_outputs,
            "class_code": nodes["tree"] % self._n_outputs
            + len(self.classes)
            - self._n_outputs,
            "node_no": node_no,
            "feature": pa.array(["", *self.feature_names]).take(
                (nodes["feature"] + 1) * is_split
            ),
            "threshold": thresholds[nodes["feature"], nodes["cut"]],
            "left_no": np.where(is_split, node_no[nodes["left"]], -1),
            "right_no": np.where(is_split, node_no[nodes["left"]] + 1, -1),
            **{
                name: nodes[name].copy()
                for name in ("missing_left", "leaf_value", "gain", "cover")
            },
        }
        return TreeEnsemble(
            self.feature_names, self.classes, pa.table(columns), asdict(self.params)
        )

    def _as_trees(self, nodes: np.ndarray) -> PendingTrees:
        left = nodes["left"].copy()
        is_root = np.ones(len(nodes), bool)
        is_root[left[left >= 0]] = is_root[left[left >= 0] + 1] = False
        roots = np.flatnonzero(is_root)
        split_fields = (
            nodes[name].copy() for name in ("feature", "cut", "missing_left")
        )
        return PendingTrees(
            Forest(roots, *split_fields, left, left + (left >= 0)),
            nodes["leaf_value"].copy(),
            n_finished=int(
                (nodes["tree"][roots] < self.finished_rounds * self._n_outputs).sum()
            ),
            n_classes=len(self.classes),
            n_outputs=self._n_outputs,
            n_features=len(self.edges),
            n_bins=self._n_bins,
        )

    def _draw_samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row sampling seed and the sampled feature subset for each tree."""
        n_trees = self.params.n_estimators * self._n_outputs
        n_features = len(self.edges)
        draws = np.random.default_rng(self.params.seed % 2**64).integers(
            2**32, size=(n_trees, 1 + n_features)
        )
        n_sampled = max(1, int(self.params.colsample_bytree * n_features))
        features = np.sort(draws[:, 1:].argsort(axis=1)[:, :n_sampled], axis=1)
        return draws[:, 0].astype(np.uint32) | 1, features.astype(np.int16)

    @property
    def _unfinished(self) -> np.ndarray:
        """A view of the nodes of the current round."""
        return self._recent[
            np.count_nonzero(
                self._recent["tree"] < self.finished_rounds * self._n_outputs
            ) :
        ]

    def _records(self, nodes: np.ndarray, kind: np.dtype) -> np.ndarray:
        records = np.zeros(len(nodes), kind)
        records["node"], records["tree"] = (
            nodes,
            self._unfinished["tree"][nodes] % self._n_outputs,
        )
        return records

    def _small_nodes(
        self, pairs: np.ndarray, splits: np.ndarray, n_levels: int, max_cells: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the sibling `pairs` (2 x pairs) whose rows should be gathered, based on their parents' `splits`.

        Returns a mask over the pairs and the SMALL_NODE_DTYPE records of the selected nodes. Gathered rows are capped
        at the equivalent of `max_cells` cells. Nodes over that limit are scanned like large nodes.
        """
        is_small = (
            (splits["children"] == 0)
            & (splits["n_rows"] <= MAX_SUBTREE_ROWS)
            & (n_levels >= MIN_SUBTREE_LEVELS)
        )
        n_gathered = np.cumsum(splits["n_rows"] * is_small)
        is_small &= (
            n_gathered * (1 + self._features.shape[1] // FEATURES_PER_CELL) <= max_cells
        )
        nodes = self._records(pairs.T[is_small].ravel(), SMALL_NODE_DTYPE)
        nodes["batch"] = (n_gathered[is_small] // MAX_SUBTREE_ROWS).repeat(2)
        return is_small, nodes

    def _split(
        self, level: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply `splits` to the nodes in `level`.

        Returns the indices in `level` of the nodes with a splittable child, and the next level: the lower-cover child
        of each of those nodes, followed by the higher-cover children.
        """
        first_child = len(self._recent)
        round_start = first_child - len(self._unfinished)
        self._weigh(round_start + level, splits["total"])

        slots = np.flatnonzero(splits["cut"] > 0)
        parents = round_start + level[slots]
        splits = splits[slots]
        left_idx = first_child + 2 * np.arange(len(slots))
        trees = self._recent["tree"][parents]
        children = self._add_leaves(trees.repeat(2))
        splits["feature"] = self._features[trees, splits["feature"]]
        for name in ("feature", "cut", "missing_left", "gain"):
            self._recent[name][parents] = splits[name]
        self._recent["left"][parents], self._recent["leaf_value"][parents] = left_idx, 0
        self._weigh(first_child + np.arange(len(children)), get_child_sums(splits))

        covers = children["cover"].reshape(-1, 2)
        is_splittable = covers.max(axis=1) >= 2 * self.params.min_child_weight
        children_by_cover = left_idx[:, None] + covers.argsort(axis=1, kind="stable")
        return (
            slots[is_splittable],
            children_by_cover[is_splittable].T.ravel() - round_start,
        )

    def _add_leaves(self, trees: np.ndarray) -> np.ndarray:
        """Append one leaf per entry of `trees`, and return a view of the new records."""
        start = len(self._recent)
        padding = np.zeros(len(trees) * NODE_DTYPE.itemsize, np.uint8)
        self._recent = np.concatenate([self._recent.view(np.uint8), padding]).view(
            NODE_DTYPE
        )
        leaves = self._recent[start:]
        leaves["tree"], leaves["left"] = trees, -1
        return leaves

    def _weigh(self, nodes: np.ndarray, sums: np.ndarray) -> None:
        """Set each node's leaf value (one Newton step) and cover from its gradient and hessian sums."""
        gradient, hessian = sums.T
        step = (
            -self.params.learning_rate
            * gradient
            / np.maximum(hessian + self.params.reg_lambda, 1e-12)
        )
        self._recent["leaf_value"][nodes] = (
            np.rint(step / LEAF_VALUE_RESOLUTION) * LEAF_VALUE_RESOLUTION
        )
        self._recent["cover"][nodes] = hessian


def _record_splits(
    results: list[tuple[np.ndarray, np.ndarray]], splits: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    """Store a pass's results in `splits`, indexed by node. Return `buffer` extended with them, subtrees included."""
    offset = len(buffer)
    buffer = concat_splits([buffer, *(new_splits for _, new_splits in results)])
    for nodes, new_splits in results:
        chunk = buffer[offset : offset + len(new_splits)]
        chunk["children"] += offset * (chunk["children"] > 0)
        splits[nodes] = chunk[: len(nodes)]
        offset += len(chunk)
    return buffer


def _select_nodes(nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Filter `nodes` by `mask` and remap their child indices. The mask must select whole trees."""
    selected = nodes[mask]
    selected["left"] = np.where(
        selected["left"] >= 0, (np.cumsum(mask) - 1)[selected["left"]], -1
    )
    return selected
