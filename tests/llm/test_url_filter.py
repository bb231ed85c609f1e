import random
from dataclasses import astuple

import numpy as np
import pytest

from larder.llm.link_graph import propagate_trust
from larder.llm.queries import URL_RULES, url_verdicts
from larder.llm.url_filter import classify_urls
from larder.llm.url_rules import UrlRule, with_best_rule
from larder.operators import joins
from larder.sources.tables import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpora import uses_python_workers, table

SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, as_table):
    cases = [
        (
            "https://WWW.Example.com/en/a?x=/#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://blog.example.com/en/",
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/x", "notexample.com", "/en/x", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        (
            "ftp://Ä.example.net/es/" + "p" * 50_000,
            "Ä.example.net",
            "/es/" + "p" * 50_000,
            "net/es/",
            "block",
        ),
        ("http://example.org#/en/", "example.org", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    rules = (
        create_local_df(spark, map(astuple, URL_RULES), RULES_SCHEMA)
        if as_table
        else URL_RULES
    )
    classified_df = classify_urls(
        table(spark, [(n, case[0], None) for n, case in cases_with_ids], SCHEMA), rules
    )
    assert not uses_python_workers(classified_df)
    assert_same_rows(
        classified_df.drop("trust", "distrust"),
        [(n, *case[1:]) for n, case in cases_with_ids],
    )


def test_rule_list_and_salted_join_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    rng = random.Random(5)

    def make_host_and_path(max_labels: int, max_chars: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            rng.choices("/x𝒴", k=rng.randint(0, max_chars))
        )

    def find_best_rule(host: str, path: str) -> tuple:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        _, verdict, name = max(
            ((len(rule.name), rule.verdict, rule.name) for rule in matches),
            default=(0, None, None),
        )
        return host, path, name, verdict

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *make_host_and_path(2, 3))
        for _ in range(40)
    ] * 2
    rows = [make_host_and_path(4, 5) for _ in range(300)] + [
        (rules[0].host, rules[0].path)
    ] * 150
    rows += [("", ""), ("a." * 20_000 + "b", "/x"), ("a..b.", "/")]
    pages_df = create_local_df(spark, rows, "host string, path string").repartition(3)
    for rule_source in (
        rules,
        create_local_df(spark, map(astuple, rules), RULES_SCHEMA),
    ):
        result_df = with_best_rule(pages_df, rule_source).select(
            "host", "path", "best.*"
        )
        assert_same_rows(result_df, [find_best_rule(*row) for row in rows])


def test_accepts_empty_rules_table_and_rejects_invalid_rules(spark):
    pages_df = create_local_df(spark, [("a.test", "/")], "host string, path string")
    assert_same_rows(
        with_best_rule(pages_df, create_local_df(spark, [], RULES_SCHEMA)),
        [("a.test", "/", None)],
    )
    for rule in [
        ("deny", "test", "/"),
        (None, "test", "/"),
        ("block", "", "/"),
        ("block", "test", None),
    ]:
        with pytest.raises(ValueError):
            with_best_rule(pages_df, create_local_df(spark, [rule], RULES_SCHEMA))
        with pytest.raises(ValueError):
            UrlRule(*rule)


def test_distrust_propagates_only_to_hosts_linking_to_blocked_hosts(spark):
    # All hosts below are fake test values.
    links = {
        "spam": ["victim"],
        "farm": ["spam"],
        "feeder": ["farm"],
        "good": ["friend"],
    }
    links |= {
        "victim": [],
        "friend": [],
        "lone": [],
        "big-casino": [],
        "fan": ["big-casino"],
        "occasinonal": [],
    }
    html = {
        host: "".join(
            f'<A class="x" HREF="//{target.upper()}.test/p">' for target in links[host]
        )
        for host in links
    }
    rows = [
        (n, f"http://{host}.test/", html[host] + '<a href="/spam.test">')
        for n, host in enumerate(links)
    ]
    rules = [
        UrlRule("block", "spam.test"),
        UrlRule("allow", "spam.test"),
        UrlRule("allow", "good.test"),
    ]
    pages = classify_urls(
        table(spark, rows, SCHEMA), rules, blocked_words=["casino"]
    ).collect()
    pages_by_host = {row.host.removesuffix(".test"): row for row in pages}
    blocked = {host for host, row in pages_by_host.items() if row.verdict == "block"}
    assert blocked == {"spam", "farm", "feeder", "big-casino", "fan"}
    assert (
        pages_by_host["good"].trust
        > pages_by_host["friend"].trust
        > pages_by_host["lone"].trust
        == 0
    )


def test_many_isolated_seeds_do_not_change_verdicts(spark):
    # All hosts below are fake test values.
    links = {
        "spam": "victim",
        "farm": "spam",
        "feeder": "farm",
        "good": "friend",
        "victim": "",
        "friend": "",
    }
    html = {
        host: f'<a href="//{target}.test/">' if target else ""
        for host, target in links.items()
    }
    pages_df = table(
        spark,
        [(n, f"http://{host}.test/", html[host]) for n, host in enumerate(links)],
        SCHEMA,
    )
    rules = [UrlRule("block", "spam.test"), UrlRule("allow", "good.test")]
    isolated_seeds_df = spark.range(10_000).selectExpr(
        "concat('idle-', id, '.test') AS host", "id % 2 = 0 AS trusted"
    )
    for seeds_df in (None, isolated_seeds_df):
        blocked = {
            page.host
            for page in classify_urls(pages_df, rules, seeds_df).collect()
            if page.verdict == "block"
        }
        assert blocked == {"spam.test", "farm.test", "feeder.test"}


def test_cycle_scores_converge_within_tolerance_with_many_seeds(spark):
    links_df = create_local_df(
        spark, [("0", "other"), ("other", "0")], "source string, target string"
    )
    seeds_df = spark.range(1000).selectExpr("string(id) AS host", "false AS trusted")
    scores = {
        row.host: row.distrust
        for row in propagate_trust(links_df, seeds_df, damping=0.5).collect()
    }
    expected = np.array([4 / 3, 2 / 3, 1]) * 1000 / 1001
    assert [scores["0"], scores["other"], scores["1"]] == pytest.approx(
        expected, abs=0.01
    )


def test_scores_match_personalised_pagerank(spark):
    rng, n, damping = random.Random(2), 30, 0.4
    edges = [(rng.randrange(n - 5), rng.randrange(n)) for _ in range(70)]
    links_df = table(
        spark,
        [*((str(a), str(b)) for a, b in edges * 2), (None, "1")],
        "source string, target string",
    )
    seed_rows = [("0", True), ("1", True), ("1", True), ("2", False), ("3", None)]
    seeds_df = spark.createDataFrame(seed_rows, "host string, trusted boolean")
    scores = {
        int(row.host): row
        for row in propagate_trust(
            links_df, seeds_df, damping, tolerance=0.002
        ).collect()
    }

    adjacency = np.zeros((n, n))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    for name, matrix, seed_hosts in [
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ]:
        restart = np.isin(np.arange(n), seed_hosts) / len(seed_hosts)
        transition_matrix = np.array(
            [row / row.sum() if row.any() else restart for row in matrix]
        )
        expected = len(seed_hosts) * np.linalg.solve(
            np.eye(n) - damping * transition_matrix.T, (1 - damping) * restart
        )
        assert [
            scores[host][name] if host in scores else 0 for host in range(n)
        ] == pytest.approx(expected, abs=0.008)


def test_empty_table(spark):
    assert classify_urls(table(spark, [], SCHEMA), URL_RULES).isEmpty()


def test_query_classifies_all_pages_and_uses_graph_only_when_no_rule_matches(
    spark, data_root
):
    classified_df = url_verdicts(spark, f"{data_root}/sf0.01")
    pages_df = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    assert_same_rows(classified_df.select("page_id"), pages_df.select("page_id"))
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for page in classified_df.collect():
        assert page.verdict == verdict_by_rule.get(
            page.rule, "block" if page.distrust > max(page.trust, 0.05) else "allow"
        )
