"""A fitted boosted tree model, stored as a node table with its feature names and class labels."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa

from larder.models.routing import BITMASK_LEVELS, Forest, LeafRouter, bin_values

NODE_KEY = ("boost_round", "class_code", "node_no")
NODE_SCHEMA = pa.schema(
    [
        ("boost_round", pa.int32()),
        ("class_code", pa.int32()),
        ("node_no", pa.int32()),
        ("feature", pa.string()),
        ("threshold", pa.float64()),
        ("missing_left", pa.bool_()),
        ("left_no", pa.int32()),
        ("right_no", pa.int32()),
        ("leaf_value", pa.float64()),
        ("gain", pa.float64()),
        ("cover", pa.float64()),
    ]
)
# Models are broadcast, so their size is capped. The limit fits 300 rounds of five full trees of depth 12.
MAX_MODEL_NODES = 2**24


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A boosted tree ensemble. A row's score for a class is the sum of its leaf values in that class's trees.

    Node 0 is a tree's root. A split routes values strictly below `threshold` to `left_no`; `missing_left` determines
    whether missing values also go left. Leaves have a `left_no` of -1. `class_code` is an index into `classes`. A
    binary model has trees for the second class only, and the first class scores 0.
    """

    feature_names: tuple[str, ...]
    classes: tuple[int, ...]
    nodes: pa.Table
    params: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if not 0 < self.nodes.num_rows <= MAX_MODEL_NODES:
            raise ValueError(f"a model needs between 1 and {MAX_MODEL_NODES} nodes")
        nodes = self.nodes.select(NODE_SCHEMA.names).cast(NODE_SCHEMA)
        object.__setattr__(
            self, "nodes", nodes.sort_by([(name, "ascending") for name in NODE_KEY])
        )
        object.__setattr__(self, "feature_names", tuple(self.feature_names))
        object.__setattr__(self, "classes", tuple(self.classes))

    @cached_property
    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """The model state that tasks need for scoring, as plain arrays. Trees are ordered by class, then by round."""

    def __init__(self, model: TreeEnsemble):
        nodes = {name: model.nodes[name].to_numpy() for name in NODE_SCHEMA.names}
        is_split = nodes["left_no"] >= 0
        split_feature = np.full(len(is_split), -1, np.int32)
        split_bin = np.zeros(len(is_split), np.int32)
        self.edges = []
        for feature_idx, name in enumerate(model.feature_names):
            uses_feature = is_split & (nodes["feature"] == name)
            edges, edge_idx = np.unique(
                nodes["threshold"][uses_feature], return_inverse=True
            )
            split_feature[uses_feature], split_bin[uses_feature] = (
                feature_idx,
                edge_idx + 1,
            )
            self.edges.append(edges)
        if (split_feature[is_split] < 0).any():
            raise ValueError("a tree splits on a feature that the model does not list")

        is_root = nodes["node_no"] == 0
        tree_key = np.cumsum(is_root, dtype=np.int64) << 32
        left, right = (
            np.where(
                is_split,
                np.searchsorted(tree_key + nodes["node_no"], tree_key + nodes[side]),
                -1,
            ).astype(np.int32)
            for side in ("left_no", "right_no")
        )
        roots = np.flatnonzero(is_root)
        self.outputs = np.unique(nodes["class_code"])
        self.n_rounds = len(np.unique(nodes["boost_round"]))
        if len(roots) != len(self.outputs) * self.n_rounds:
            raise ValueError(
                "every boosting round needs one tree for each class that has trees"
            )
        roots = roots.reshape(self.n_rounds, -1).T.ravel()

        self.classes = np.array(model.classes, np.int32)
        self.n_bins = max(map(len, self.edges), default=0) + 2
        self.forest = Forest(
            roots, split_feature, split_bin, nodes["missing_left"], left, right
        )
        self.leaf_values = nodes["leaf_value"]

    def scores(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return class scores with shape (rows, classes), given one array of doubles per feature."""
        bins = self.bins(features)
        bias, groups = self._by_depth
        scores = np.tile(bias, (bins.shape[1], 1))
        for router, classes, class_offsets in groups:
            for rows, leaves in router.look_up(bins, self.leaf_values):
                scores[rows, classes] += np.add.reduceat(leaves, class_offsets, axis=1)
        return scores

    def predictions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the highest-scoring class for each row. Ties go to the first class."""
        return self.classes[self.scores(features).argmax(axis=1)]

    def staged_scores(
        self, features: Sequence[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices and their class scores after each boosting round, with shape (rows, classes, rounds)."""
        for rows, leaves in self._all_trees.look_up(
            self.bins(features), self.leaf_values
        ):
            scores = np.zeros((len(leaves), len(self.classes), self.n_rounds))
            scores[:, self.outputs] = leaves.reshape(
                len(leaves), -1, self.n_rounds
            ).cumsum(axis=2)
            yield rows, scores

    def bins(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Bin the features by the forest's split thresholds. The result has shape (features, rows)."""
        return np.stack(
            [
                bin_values(values, edges, self.n_bins)
                for values, edges in zip(features, self.edges)
            ]
        )

    @cached_property
    def _all_trees(self) -> LeafRouter:
        return LeafRouter(self.forest, len(self.edges), self.n_bins)

    @cached_property
    def _by_depth(
        self,
    ) -> tuple[np.ndarray, list[tuple[LeafRouter, np.ndarray, np.ndarray]]]:
        """Sum single-leaf trees into a per-class bias, and group the rest by depth to keep shallow trees cheap.

        Each group holds its router, its classes and the offset of each class's first tree.
        """
        roots = self.forest.roots
        depths = self.forest.depths()
        classes = self.outputs.repeat(self.n_rounds)
        bias = np.bincount(
            classes, self.leaf_values[roots] * (depths == 0), len(self.classes)
        )
        buckets = np.where(depths > 0, depths.clip(3, BITMASK_LEVELS + 1), 0)
        groups = []
        for bucket in np.unique(buckets[buckets > 0]):
            router = LeafRouter(
                self.forest._replace(roots=roots[buckets == bucket]),
                len(self.edges),
                self.n_bins,
            )
            groups.append(
                (router, *np.unique(classes[buckets == bucket], return_index=True))
            )
        return bias, groups
