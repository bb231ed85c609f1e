"""URL filtering: allow or block pages by explicit rules, falling back to the host's link graph trust scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
    when,
)

from larder.functions.values import column
from larder.llm.link_graph import propagate_trust
from larder.llm.texts import fold_ascii, text_or_empty
from larder.llm.url_rules import UrlRule, with_best_rule
from larder.operators.joins import GROUP_ROWS, GroupSummary
from larder.workspace import materialize, materialize_narrow

# Score tolerance as a fraction of `min_distrust`. MIN_TOLERANCE is the lower bound when that threshold is near 0.
RELATIVE_TOLERANCE = 0.01
MIN_TOLERANCE = 1e-12

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = (),
    min_distrust: float = 0.05,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per page: `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust`.

    The longest matching rule applies, and block rules win ties. A page with no matching rule is blocked if its host's
    distrust is at least `min_distrust` and exceeds its trust. A host becomes a trusted or blocked seed if rules allow
    or block most of its pages, and is always a blocked seed if a word in its name is in `blocked_words`. `seeds`
    (`host`, `trusted`) adds curated lists of any size. For more than a few hundred rules, pass a DataFrame with
    `verdict`, `host` and `path` columns.

    A URL that is null or lacks `://` gets an empty host and path, matches no rule, is excluded from the graph, and is
    allowed. Null HTML has no links; long HTML is not truncated. Duplicate rows are preserved, empty input gives an
    empty result, and other columns are ignored. The HTML is read once and never shuffled.
    """
    url = text_or_empty(url_column)
    linked_hosts = regexp_extract_all(
        text_or_empty(html_column), lit(_LINKED_HOST_PATTERN), 1
    )
    parsed = pages.select(
        column(id_column).alias("page_id"),
        fold_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        array_distinct(transform(linked_hosts, fold_ascii)).alias("targets"),
    )
    with_rules = with_best_rule(materialize(parsed, "addresses"), rules)

    valid_pages = with_rules.filter(col("host") != "")
    has_blocked_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(list(blocked_words))
    )
    hosts = valid_pages.groupBy("host").agg(
        count("*").alias(GROUP_ROWS),
        when(has_blocked_word, False)
        .when(2 * count_if(col("best.verdict") == "allow") > count("*"), True)
        .when(2 * count_if(col("best.verdict") == "block") > count("*"), False)
        .alias("trusted"),
    )
    hosts = materialize_narrow(hosts, "hosts")
    all_seeds = hosts.select("host", "trusted")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "trusted"))
    links = valid_pages.select(
        col("host").alias("source"), explode("targets").alias("target")
    )
    scores = propagate_trust(
        links,
        all_seeds,
        tolerance=max(RELATIVE_TOLERANCE * min_distrust, MIN_TOLERANCE),
    )

    scored = GroupSummary(
        hosts.drop("trusted").join(scores, "host", "left"), ["host"]
    ).join_onto(valid_pages)
    all_pages = scored.unionByName(
        with_rules.filter(col("host") == ""), allowMissingColumns=True
    )
    trust = coalesce("trust", lit(0.0))
    distrust = coalesce("distrust", lit(0.0))
    graph_verdict = when(
        (distrust >= min_distrust) & (distrust > trust), "block"
    ).otherwise("allow")
    return all_pages.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", graph_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
