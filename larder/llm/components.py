"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step needs only a node's smallest neighbour, which is pre-aggregated. High-degree nodes are salted when that is
joined back, so no adjacency list is ever collected. The number of steps grows with the logarithm of a component's size,
not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.workspace import materialize_narrow


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the smallest node of its `component`, which gets no row itself."""
    src, dst = map(col, edges.columns)
    directed_edge = greatest(src, dst).alias("node"), least(src, dst).alias("component")
    pointers = edges.filter(src != dst).select(*directed_edge)
    pointers = materialize_narrow(pointers.distinct(), "components")
    while (hubs := _find_hubs(pointers)).figures["n_pointing"]:
        pointers = materialize_narrow(
            _small_star(_large_star(pointers, hubs)), "components"
        )
    return pointers


def _find_hubs(pointers: DataFrame) -> GroupSummary:
    """Find the nodes with degree greater than one, each with its `lowest` target, if any.

    The graph has converged to stars exactly when no hub has an outgoing edge.
    """
    endpoints = pointers.selectExpr(
        "stack(2, node, component, component, NULL) AS (component, target)"
    )
    nodes = endpoints.groupBy("component").agg(
        F.min("target").alias("lowest"), count("*").alias(GROUP_ROWS)
    )
    return GroupSummary(
        nodes.filter(col(GROUP_ROWS) > 1), ["component"], n_pointing=count("lowest")
    )


def _large_star(pointers: DataFrame, hubs: GroupSummary) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if any."""
    return hubs.join_onto(pointers, "left").select(
        "node", coalesce("lowest", "component").alias("component")
    )


def _small_star(pointers: DataFrame) -> DataFrame:
    """Connect each node and all its targets to the smallest of those targets."""
    nodes = pointers.groupBy("node").agg(
        F.min("component").alias("lowest"), count("*").alias(GROUP_ROWS)
    )
    joined = GroupSummary(nodes.filter(col(GROUP_ROWS) > 1), ["node"]).join_onto(
        pointers, "left"
    )
    min_target = coalesce("lowest", "component")
    src = when(col("component") == min_target, col("node")).otherwise(col("component"))
    return joined.select(src.alias("node"), min_target.alias("component")).distinct()
