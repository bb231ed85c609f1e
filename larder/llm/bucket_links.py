"""Find similarity links within buckets of candidate sets, without materializing a row per candidate pair.

Sets that probe the same buckets are grouped into a `family`, which is split into size-bounded partitions called cells.
One task loads a cell and compares each incoming set against all of its sets in one vectorised operation.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from larder.llm.arrays import map_batches
from larder.llm.components import connected_components
from larder.llm.shingles import JaccardThreshold
from larder.llm.tile_matches import count_links, matches_by_tile, merge_labels
from larder.operators.joins import GROUP_ROWS, GroupSummary, with_group_aggregates
from larder.operators.sieve import KeyBloomFilter
from larder.session import get_shuffle_partitions
from larder.workspace import materialize_narrow

# A set's weight is its shingle count plus a constant that bounds the number of tiny sets in a cell.
CELL_WEIGHT = 2**17
WEIGHT_PER_SET = 64
REPRESENTATIVES_PER_CELL = 16
# A cell that receives more than this many cells' worth of sets is replicated, and they are split across the replicas.
VISITING_CELLS = 16


class CandidateLinker:
    """Find links among candidate pairs, where one node is indexed under a signature and the other probes for it.

    Each row of `entries` has a `node`, its `size`, a `signature` and `holds` (true for an index entry, false for a
    probe). `members` has each node's `text` and its number of `copies`.
    """

    def __init__(
        self, entries: DataFrame, members: DataFrame, similarity: JaccardThreshold
    ):
        self._entries = _deduplicate_buckets(entries)
        self._members = members
        self._similarity = similarity
        leader = coalesce(F.min(when(~col("holds"), col("lowest"))), col("node"))
        nodes = self._entries.groupBy("node", "size").agg(leader.alias("leader"))
        nodes = nodes.selectExpr(
            "node", "node AS label", f"size + {WEIGHT_PER_SET} AS weight", "leader"
        )
        self._nodes = _assign_cells(nodes, col("leader"))

    def components(self) -> DataFrame:
        """Return the `component` of every `node` that is connected to a smaller one.

        The first pass covers multi-cell families: each cell links its own sets and sends a few representatives up a
        tree of those cells, which merges a large group of near-duplicates in linear work. The second pass gives each
        large component its own cells and compares cells, including with themselves, wherever they still share a bucket
        with sets from different components. A candidate is therefore skipped only if it cannot change the result, and
        the texts of a small family are shuffled only in the second pass.
        """
        is_sampled = pmod(
            F.hash("node"), lit(CELL_WEIGHT)
        ) < REPRESENTATIVES_PER_CELL * col("weight")
        parent = f"xxhash64(family, part div {REPRESENTATIVES_PER_CELL})"
        is_split = col("total") > CELL_WEIGHT
        split_nodes = self._nodes.filter(is_split)
        local = split_nodes.selectExpr(
            "node", "label", "cell AS tile", "false AS is_visitor", "true AS asks"
        )
        sample = split_nodes.filter(is_sampled & (col("part") > 0)).selectExpr(
            "node", "label", parent, "true", "true"
        )
        members = KeyBloomFilter(split_nodes, xxhash64("node")).sift(
            self._members, xxhash64("node")
        )
        components = connected_components(
            self._compare(local.union(sample), members, merge_labels)
        )

        old_cell = when(is_split, col("cell")).alias("old_cell")
        nodes = self._nodes.select("node", "weight", "leader", old_cell).join(
            components, "node", "left"
        )
        nodes = nodes.withColumn("label", coalesce("component", "node"))
        nodes = with_group_aggregates(
            nodes, "label", (F.sum("weight") > CELL_WEIGHT).alias("is_large")
        )
        nodes = _assign_cells(
            nodes, when(col("is_large"), -1 - col("label")).otherwise(col("leader"))
        )
        assignments = _trips(
            nodes, _unresolved_candidate_pairs(self._shares(nodes, "label", "old_cell"))
        )
        return connected_components(
            self._compare(assignments, self._members, merge_labels).union(components)
        )

    def link_counts(self) -> DataFrame:
        """Return `n_links`, the total copies of its neighbours, for each linked `node`. Compares every candidate."""
        cells = self._shares(self._nodes)
        counts = self._compare(
            _trips(self._nodes, _candidate_pairs(cells, cells)),
            self._members,
            count_links,
        )
        return counts.groupBy(col("label").alias("node")).agg(
            F.sum("value").alias("n_links")
        )

    def _shares(self, nodes: DataFrame, *columns: str) -> DataFrame:
        """Aggregate entries by bucket, side (index or probe) and cell. Each of `columns` is null where sets differ."""
        common_values = (
            when(F.min(name) == F.max(name), F.min(name)).alias(name)
            for name in columns
        )
        grouped = self._entries.join(nodes, "node").groupBy(
            "signature", "holds", "cell"
        )
        return grouped.agg(
            struct(F.max("cell_weight").alias("weight"), "cell").alias("end"),
            *common_values,
        )

    def _compare(
        self, assignments: DataFrame, members: DataFrame, summarise: Callable
    ) -> DataFrame:
        """Compare the sets in each tile and reduce the matches to `label` and `value` rows with `summarise`."""
        similarity = self._similarity

        def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            results = chain.from_iterable(
                map(summarise, matches_by_tile(batches, similarity))
            )
            yield list(np.fromiter(results, (np.int64, 2)).T)

        with_text = assignments.join(members.select("node", "copies", "text"), "node")
        tiled = with_text.repartition(
            get_shuffle_partitions(assignments.sparkSession), "tile"
        )
        return map_batches(
            tiled.sortWithinPartitions("tile", "is_visitor"),
            compare_batches,
            "label long, value long",
        )


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of one bucket per distinct membership with a candidate pair, adding its `lowest` node.

    Near-duplicates share most of their signatures, so this removes most entries.
    """
    fingerprint = [bit_xor(xxhash64("node", "holds")), bit_xor(F.hash("node", "holds"))]
    buckets = entries.groupBy("signature").agg(
        F.min("node").alias("lowest"),
        ((F.min("node") < F.max("node")) & (F.min("holds") < F.max("holds"))).alias(
            "has_pair"
        ),
        struct(*fingerprint).alias("membership"),
        count("*").alias(GROUP_ROWS),
    )
    by_membership = buckets.filter("has_pair").groupBy(
        "lowest", "membership", GROUP_ROWS
    )
    distinct = GroupSummary(
        by_membership.agg(F.min("signature").alias("signature")).drop("membership"),
        ["signature"],
    )
    prefiltered = KeyBloomFilter(distinct.table, col("signature")).sift(
        entries, col("signature")
    )
    return materialize_narrow(
        distinct.join_onto(prefiltered).drop(GROUP_ROWS), "bucket-entries"
    )


def _assign_cells(nodes: DataFrame, family: Column) -> DataFrame:
    """Split families into cells and materialize the nodes with `family`, `total`, `part`, `cell` and `cell_weight`."""
    sized = with_group_aggregates(
        nodes.withColumn("family", family), "family", F.sum("weight").alias("total")
    )
    n_parts = ceil(col("total") / CELL_WEIGHT)
    assigned = sized.withColumns(
        {"part": pmod(xxhash64("node"), n_parts), "cell_weight": col("total") / n_parts}
    )
    return materialize_narrow(
        assigned.withColumn("cell", xxhash64("family", "part")), "cells"
    )


def _candidate_pairs(index_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    """Join each `holder` in `index_side` to each `prober` in `probe_side` on the bucket signature."""
    indexed = index_side.filter("holds").select(
        "signature", struct("*").alias("holder")
    )
    return indexed.join(
        probe_side.filter("NOT holds").select("signature", struct("*").alias("prober")),
        "signature",
    )


def _unresolved_candidate_pairs(cells: DataFrame) -> DataFrame:
    """Return the cell pairs that can still merge components: their sets are not all from one component or earlier cell.

    Cells of a bucket's largest component are paired only with cells outside it, so a huge component costs linear work.
    """
    cells = materialize_narrow(cells, "shares")
    groups = cells.filter("label IS NOT NULL").groupBy("signature", "label")
    spread = groups.agg(
        count("*").alias("n"), (F.min("cell") < F.max("cell")).alias("is_spread")
    ).filter("is_spread")
    largest = spread.groupBy("signature").agg(
        max_by("label", "n").alias("largest"), F.sum("n").alias(GROUP_ROWS)
    )
    joined = GroupSummary(largest, ["signature"]).join_onto(cells, "left")
    in_largest = "(label = largest) IS TRUE"
    inside, outside = (
        joined.filter(cond).select(cells.columns)
        for cond in (in_largest, f"NOT ({in_largest})")
    )
    pairs = _candidate_pairs(outside, cells).union(_candidate_pairs(inside, outside))
    return pairs.filter(
        "(holder.label = prober.label OR holder.old_cell = prober.old_cell) IS NOT TRUE"
    )


def _trips(nodes: DataFrame, meetings: DataFrame) -> DataFrame:
    """Assign each set to every `tile` that needs it. For each cell pair, the smaller cell is sent to the larger."""
    pair_exprs = (
        "greatest(holder.end, prober.end).cell AS host",
        "least(holder.end, prober.end) AS guest",
    )
    cell_pairs = meetings.selectExpr(*pair_exprs).distinct()
    n_replicas = ceil(F.sum("guest.weight") / (VISITING_CELLS * CELL_WEIGHT)).alias(
        "n_copies"
    )
    joined = cell_pairs.join(cell_pairs.groupBy("host").agg(n_replicas), "host")
    tile = xxhash64("host", pmod("guest.cell", "n_copies")).alias("tile")
    grouped = joined.select(
        "*", tile, explode(array("host", "guest.cell")).alias("cell")
    ).groupBy("cell", "tile")
    roles = grouped.agg(
        expr("bool_or(cell != host) AS is_visitor"),
        expr("bool_or(cell = guest.cell) AS asks"),
    )
    return nodes.join(roles, "cell").select(
        "node", "label", "tile", "is_visitor", "asks"
    )
