"""Training data preparation for boosting: class discovery, feature binning and block packing."""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, lit, when

from larder.functions.values import column
from larder.models.routing import bin_values
from larder.models.scoring import feature_columns
from larder.operators.quantiles import RankedValues, unpivot_to_series, order_statistics
from larder.operators.sampling import RANDOM_KEY
from larder.schema import require_columns
from larder.session import ship_library
from larder.training.blocks import (
    BLOCK_ROWS,
    MESSAGE_SCHEMA,
    Block,
    BlockTable,
    Message,
    SharedBlock,
)
from larder.training.params import DEFAULT_BINS

# Maximum amount by which a bin edge may fall below its exact rank, as a fraction of one bin.
BIN_EDGE_ERROR = 1 / 8
MAX_CLASSES = 1000
# Each partition emits its own histograms, so it must be large enough to amortize that cost but small enough to cache.
MIN_SHARD_ROWS = 10_000
MAX_SHARD_ROWS = 4_000_000


def split_features_label(
    df: DataFrame, label: str, ids: Sequence[str] = ()
) -> list[str]:
    """Return the feature column names in schema order, excluding the label, random key and ID columns."""
    require_columns(df, [label])
    return [name for name in df.columns if name not in (label, RANDOM_KEY, *ids)]


class Binning(NamedTuple):
    """The row subset, features and per-feature bin edges used by one fit."""

    subset: int
    features: Sequence[str]
    edges: Sequence[np.ndarray]

    @property
    def n_bins(self) -> int:
        """The number of bins: one per interval defined by the edges, plus one for missing values."""
        return max(1, *map(len, self.edges)) + 2


class TrainingData:
    """A labelled DataFrame and the row subsets to train models on.

    The input is scanned several times, so it should be materialized. Rows with a null label are ignored. `classes`
    defaults to the distinct labels.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        classes: Sequence[int] | None = None,
        subsets: Sequence[Column] = (),
    ):
        if not features:
            raise ValueError("a model needs at least one feature")
        self.spark = df.sparkSession
        self.features = tuple(features)
        self.has_draws = RANDOM_KEY in df.columns
        self._subsets = [coalesce(subset, lit(False)) for subset in subsets] or [
            lit(True)
        ]
        self._label = column(label).cast("int")
        self._rows = df.filter(self._label.isNotNull())
        self._values = feature_columns(df, features)
        self._edges: dict[int, dict[tuple[int, str], np.ndarray]] = {}
        self._binnings: dict[tuple, Binning] = {}

        counts_df = self._rows.groupBy(self._label).agg(
            array(*map(count_if, self._subsets))
        )
        counts = {
            label: sizes
            for label, sizes in counts_df.limit(MAX_CLASSES + 1).collect()
            if any(sizes)
        }
        self.classes = tuple(sorted(counts if classes is None else classes))
        if not 2 <= len(self.classes) <= MAX_CLASSES:
            raise ValueError(f"a classifier needs between 2 and {MAX_CLASSES} classes")
        if unknown_labels := set(counts) - set(self.classes):
            raise ValueError(f"labels outside the classes: {sorted(unknown_labels)}")
        class_counts = np.array(list(counts.values()), np.int64).reshape(
            -1, len(self._subsets)
        )
        self.n_rows: list[int] = class_counts.sum(axis=0).tolist()
        self.n_classes_seen: list[int] = (class_counts > 0).sum(axis=0).tolist()

    def binning(
        self,
        subset: int = 0,
        features: Sequence[str] | None = None,
        max_bins: int = DEFAULT_BINS,
    ) -> Binning:
        """Return approximate quantile bins for the subset's rows. Identical requests return the same cached object."""
        if max_bins not in self._edges:
            self._edges[max_bins] = self._find_edges(max_bins)
        features = self.features if features is None else tuple(features)
        binning = Binning(
            subset, features, [self._edges[max_bins][subset, name] for name in features]
        )
        return self._binnings.setdefault((subset, features, max_bins), binning)

    def blocks(self, binnings: Sequence[Binning]) -> BlockTable:
        """Build the table of binned rows, storing each binning once. A fit's ID is its index in `binnings`."""
        ship_library(self.spark)
        n_rows = sum(self.n_rows[binning.subset] for binning in binnings)
        n_shards = min(
            self.spark.sparkContext.defaultParallelism, n_rows // MIN_SHARD_ROWS
        )
        n_shards = max(2, n_shards, math.ceil(n_rows / MAX_SHARD_ROWS))

        used_subsets = sorted({binning.subset for binning in binnings})
        input_df = self._rows.select(
            self._label.alias("label"),
            (col(RANDOM_KEY) if self.has_draws else lit(0))
            .cast("bigint")
            .alias("draw"),
            *(self._subsets[subset].alias(f"in_{subset}") for subset in used_subsets),
            *(
                feature_col.alias(f"feature_{idx}")
                for idx, feature_col in enumerate(self._values)
            ),
        ).filter(" OR ".join(f"in_{subset}" for subset in used_subsets))
        packer = _BlockPacker(self.features, self.classes, binnings)
        return BlockTable(
            input_df.repartition(n_shards).mapInArrow(packer.pack_rows, MESSAGE_SCHEMA),
            n_shards,
            n_rows,
        )

    def _find_edges(self, max_bins: int) -> dict[tuple[int, str], np.ndarray]:
        def get_ranks(n_values: int) -> list[int]:
            """Return evenly spaced ranks, starting at the minimum so that a split can isolate missing values."""
            return [n_values * step // (max_bins - 2) for step in range(max_bins - 2)]

        keys = [
            (subset, name)
            for subset in range(len(self._subsets))
            for name in self.features
        ]
        series = unpivot_to_series(
            self._rows,
            [when(subset, value) for subset in self._subsets for value in self._values],
        )
        stats = order_statistics(
            series,
            get_ranks,
            rank_error=BIN_EDGE_ERROR / max_bins,
            cells_per_octave=4 * max_bins,
        )
        raw_edges = (
            list(stats.get(idx, RankedValues()).at.values()) for idx in range(len(keys))
        )
        max_float = sys.float_info.max
        return {
            key: np.unique(np.clip(edges, -max_float, max_float))
            for key, edges in zip(keys, raw_edges)
        }


def find_first_fit_indices(binnings: Sequence[Binning]) -> list[int]:
    """For each fit, return the index of the first fit that shares its Binning object."""
    first_fit_by_binning: dict[int, int] = {}
    return [
        first_fit_by_binning.setdefault(id(binning), fit)
        for fit, binning in enumerate(binnings)
    ]


class _BlockPacker(NamedTuple):
    features: tuple[str, ...]
    classes: tuple[int, ...]
    binnings: Sequence[Binning]

    def pack_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_fits = find_first_fit_indices(self.binnings)
        for table in _rebatch(batches, BLOCK_ROWS):
            values = {
                name: table[f"feature_{idx}"].to_numpy()
                for idx, name in enumerate(self.features)
            }
            labels = np.searchsorted(self.classes, table["label"].to_numpy()).astype(
                np.uint16
            )
            draws = table["draw"].to_numpy().astype(np.uint32)
            for first_fit in sorted(set(first_fits)):
                binning = self.binnings[first_fit]
                rows = np.flatnonzero(table[f"in_{binning.subset}"].to_numpy())
                if len(rows):
                    columns = zip(binning.features, binning.edges)
                    bins = np.stack(
                        [
                            bin_values(values[name][rows], edges, binning.n_bins)
                            for name, edges in columns
                        ]
                    )
                    scores = {
                        fit: None
                        for fit, owner_fit in enumerate(first_fits)
                        if owner_fit == first_fit
                    }
                    yield Message(
                        first_fit,
                        0,
                        SharedBlock(Block(bins, labels[rows], draws[rows]), scores),
                    ).to_arrow()


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows >= n_rows:
            yield buffer.slice(0, n_rows)
            buffer = buffer.slice(n_rows)
    if buffer is not None and buffer.num_rows:
        yield buffer
