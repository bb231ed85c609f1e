"""URL rule matching. Precedence is longest match, then block over allow, then the name that sorts last.

A rule matches its host and all subdomains, by path prefix. A hand-written list of rules compiles to a single expression
and needs no shuffle. A DataFrame of rules, such as a public blocklist, is matched with equi-joins instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    explode,
    least,
    left,
    length,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.workspace import materialize

VERDICTS = ("allow", "block")

_URL_KEY = ["host", "path"]


@dataclass(frozen=True)
class UrlRule:
    """An "allow" or "block" rule for a lowercase host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )
        if not self.host or self.path is None:
            raise ValueError("a rule needs a host and a path")

    @property
    def name(self) -> str:
        return self.host + self.path


def with_best_rule(pages: DataFrame, rules: Sequence[UrlRule] | DataFrame) -> DataFrame:
    """Add a `best` struct (`rule`, `verdict`) with the best match for each row's `host` and `path`, or null if none.

    A rules DataFrame has the fields of `UrlRule` as columns. Duplicate rules are ignored and invalid rules raise.
    """
    if isinstance(rules, DataFrame):
        return _join_best_rule(pages, rules.select("verdict", "host", "path"))
    return pages.withColumn("best", _best_rule(rules, col("host"), col("path")))


def _best_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    best = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.name), rule.verdict == "block", rule.name),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best = best.when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
    return best


def _join_best_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Find each URL's best rule by joining on domain and path prefix.

    A URL generates one join key per domain suffix and distinct path length in that domain's rules, so its cost does
    not grow with the number of rules, even those for its own host.
    """
    is_valid = (
        col("verdict").isin(*VERDICTS) & (col("host") != "") & col("path").isNotNull()
    )
    if invalid := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"a rule needs a host, a path and the verdict allow or block, unlike {invalid}"
        )
    lookup = materialize(
        rules.selectExpr("host AS domain", "path AS prefix", "verdict").distinct(),
        "url-rules",
    )
    max_labels = lookup.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    prefix_lengths = lookup.select(
        "domain", length("prefix").alias("prefix_chars")
    ).distinct()

    urls = materialize(
        pages.groupBy(_URL_KEY).agg(count("*").alias("n_pages")), "distinct-addresses"
    )
    depths = sequence(lit(1), least(_count_host_labels("host"), lit(max_labels)))
    domains = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    keyed = _skew_join(
        urls.withColumn("domain", explode(domains)), prefix_lengths, ["domain"]
    )
    keyed = keyed.filter(length("path") >= col("prefix_chars")).withColumn(
        "prefix", left("path", "prefix_chars")
    )
    matches = _skew_join(keyed, lookup, ["domain", "prefix"]).withColumn(
        "rule", concat("domain", "prefix")
    )

    precedence = struct(length("rule"), col("verdict") == "block", "rule")
    best = max_by(struct("rule", "verdict"), precedence).alias("best")
    best_matches = matches.groupBy(_URL_KEY).agg(
        best, F.max("n_pages").alias(GROUP_ROWS)
    )
    return (
        GroupSummary(best_matches, _URL_KEY).join_onto(pages, "left").drop(GROUP_ROWS)
    )


def _skew_join(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join `df` with `lookup`, spreading skewed keys, such as the domain `com`, across tasks."""
    key_counts = df.groupBy(keys).agg(count("*").alias(GROUP_ROWS))
    return (
        GroupSummary(lookup.join(key_counts, keys), keys).join_onto(df).drop(GROUP_ROWS)
    )


def _count_host_labels(host: str) -> Column:
    return size(split(host, r"\."))
