from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from larder.llm import exact_dedup, queries
from larder.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from larder.llm.statements import EXACT_COPIES_SQL
from larder.operators import sieve
from tests.compare import assert_matches_sql, assert_same_rows, open_tables
from tests.llm.corpora import uses_python_workers, table

LONG_TEXT = "x" * 300_000
ROWS = [
    *enumerate(
        ["Hello", "hELLO", "hello ", "Ärger", "ärger", "äRGER", None, "", "other"]
    ),
    *enumerate([LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT + "A"], 9),
    (20, "twice"),
    (20, "twice"),
    (20, "same id"),
    (None, "HELLO"),
    (None, "no id at all"),
    *((100 + n, "a flood of copies") for n in range(200)),
]


def expected_rows() -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[(text or "").encode().lower()].append((doc_id, text))
    ordered = [
        sorted(group, key=lambda row: 1 if row[0] is None else -row[0])
        for group in groups.values()
    ]
    return [
        (row[0], group[0][0], len(group), n == 0, row[1])
        for group in ordered
        for n, row in enumerate(group)
    ]


@pytest.mark.parametrize("sieve_words", [sieve.SIEVE_WORDS, 1])
def test_duplicate_groups_match_brute_force_regardless_of_prefilter_saturation(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    actual_df = find_exact_duplicates(table(spark, ROWS), carry=["text"])
    assert not uses_python_workers(actual_df)
    assert_same_rows(actual_df, expected_rows())


def test_dedup_keeps_one_full_row_per_group(spark):
    docs_df = table(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and not uses_python_workers(deduped_df)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(row[0], row[4]) for row in expected_rows() if row[3]],
    )


def test_computes_digests_only_for_duplicate_candidates(spark):
    rows = list(
        enumerate(["only this length", "abc", "xyz", LONG_TEXT + "a", LONG_TEXT + "b"])
    )
    hashed_df = exact_dedup._hash_duplicate_candidates(
        table(spark, rows), "doc_id", "text"
    )
    assert_same_rows(
        hashed_df.filter(col("digest").isNotNull()).select("doc_id"), [(3,), (4,)]
    )


def test_empty_table(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()


def test_query_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), open_tables(data_dir), EXACT_COPIES_SQL
    )
