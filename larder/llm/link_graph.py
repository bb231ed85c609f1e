"""Trust and distrust scores for the host link graph, computed by personalised PageRank on DataFrames.

Trust propagates along links from trusted seeds (Gyöngyi et al. 2004). Distrust propagates backwards from blocked seeds
(Krishnan and Raj 2006): a host is penalised for linking to a bad host, but not for receiving a link from one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from larder.functions.values import safe_divide
from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.workspace import materialize_narrow

_SIGNALS = ("trust", "distrust")
_NODE_KEY = ["signal", "host"]


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for every host reachable from a seed.

    `links` has `source` and `target` hosts. Links are deduplicated, and self-links and null hosts are dropped.
    `seeds` has `host` and a boolean `trusted`. Each score is PageRank times that signal's seed count, so an isolated
    seed scores about 1. A random walk that reaches a dangling node restarts at the seeds.

    Each iteration propagates only the residual mass. Iteration stops when the total future contribution of that mass is
    at most `tolerance`, which bounds the error of every score regardless of the seed count. Each iteration scales the
    residual by at most `damping`, so convergence is guaranteed. High-degree hosts are salted, and sums pre-aggregated.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance positive"
        )
    edges = (
        links.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    stack_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (signal, host, neighbour)"
    signal_edges = materialize_narrow(edges.selectExpr(stack_expr), "arcs")
    degrees = materialize_narrow(
        signal_edges.groupBy(_NODE_KEY).agg(count("*").alias(GROUP_ROWS)), "degrees"
    )

    def build_frontier(masses: DataFrame) -> GroupSummary:
        aggregates = {}
        for signal in _SIGNALS:
            signal_mass = when(col("signal") == signal, col("mass"))
            aggregates |= {
                signal: F.sum(signal_mass),
                f"{signal}_moving": F.sum(when(col(GROUP_ROWS) > 0, signal_mass)),
            }
        return GroupSummary(
            masses.join(degrees, _NODE_KEY, "left"), _NODE_KEY, **aggregates
        )

    signal = when(col("trusted"), "trust").when(~col("trusted"), "distrust")
    frontiers = [
        build_frontier(
            seeds.select(signal.alias("signal"), "host", lit(1.0).alias("mass"))
            .dropna()
            .distinct()
        )
    ]
    n_seeds = frontiers[0].figures
    while any(
        damping / (1 - damping) * frontiers[-1].figures[f"{name}_moving"] > tolerance
        for name in _SIGNALS
    ):
        contributions = (
            frontiers[-1]
            .join_onto(signal_edges)
            .groupBy("signal", col("neighbour").alias("host"))
        )
        frontiers.append(
            build_frontier(
                contributions.agg(
                    F.sum(damping * col("mass") / col(GROUP_ROWS)).alias("mass")
                )
            )
        )

    visits = frontiers[0].table
    for frontier in frontiers[1:]:
        visits = visits.unionByName(frontier.table)
    scores = []
    for name in _SIGNALS:
        host_mass = F.sum(when(col("signal") == name, col("mass")))
        scores.append(
            safe_divide(
                host_mass * n_seeds[name],
                lit(sum(frontier.figures[name] for frontier in frontiers)),
            ).alias(name)
        )
    return visits.groupBy("host").agg(*scores)
