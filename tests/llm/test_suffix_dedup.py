import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import queries, suffix_dedup
from larder.llm.suffix_dedup import remove_repeated_passages
from larder.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, table
from tests.traffic import measured_traffic


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(doc for doc in docs if doc[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    results = []
    for doc_id, data in docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1) if doc_id is not None else []:
            if first_doc_by_window[data[offset : offset + length]] < doc_id:
                duplicate_mask[offset : offset + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), max_size=120).map(bytes),
    st.integers(1, 20),
)
def test_single_class_yields_lexicographic_suffix_array(data, depth):
    starts = np.arange(max(0, len(data) - depth + 1))
    suffix_array, is_duplicate = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, depth, class_bytes=0
    )
    assert suffix_array.tolist() == sorted(
        starts, key=lambda offset: data[offset : offset + depth]
    )
    prefixes = [data[offset : offset + depth] for offset in suffix_array]
    assert is_duplicate.tolist() == [
        a == b for a, b in zip([None, *prefixes], prefixes)
    ]


def test_sort_detects_hash_collisions_and_retries():
    data = b"baab" * 5 + b"abba" * 5
    args = np.frombuffer(data, np.uint8), np.arange(len(data) - 3), 4, 0
    with pytest.raises(RuntimeError):
        sort_suffixes(*args, bases=[1])
    prefixes = [
        data[offset : offset + 4]
        for offset in sort_suffixes(*args, bases=[1, *HASH_BASES])[0]
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize("length, hot_pieces", [(50, 2048), (50, 3), (7, 10)])
def test_matches_brute_force(spark, length, hot_pieces):
    rng = random.Random(length)
    passages = [random_text(rng, rng.randint(4, 40), "abcé😀") for _ in range(12)] + [
        "z" * 200,
        "\0" * 70,
    ]
    long_text = random_text(rng, 20_000)

    def make_mixed_text() -> str:
        sampled = rng.choices(passages, k=rng.randrange(5))
        return "".join(
            passage[rng.randrange(9) :] + random_text(rng, rng.randrange(4))
            for passage in sampled
        )

    rows = [(rng.randrange(-50, 200), make_mixed_text()) for _ in range(150)]
    rows += [
        *rows[:5],
        (300, None),
        (301, ""),
        (None, passages[0] * 9),
        (None, long_text[:300]),
    ]
    rows += [(302, long_text), (303, long_text[30_000:80_000] + "!" + long_text[:49])]
    rows += [(304, "q" * 49), (305, "q" * 50), (306, "q" * 50), (307, "q" * 49)]
    rows += [(400 + n, long_text[: 300 + n % 30]) for n in range(60)]
    result_df = remove_repeated_passages(
        table(spark, rows), length, block_bytes=20_000, hot_pieces=hot_pieces
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    ]
    assert_same_rows(actual, brute_force(rows, length))


def make_docs_with_common_phrases(n_docs: int) -> list[tuple]:
    """Generate synthetic documents that share four phrases separated by random text."""
    rng = random.Random(0)
    phrases = [random_text(rng, 40)[:45] for _ in range(4)]
    return [
        (doc_id, "".join(random_text(rng, 20) + phrase for phrase in phrases))
        for doc_id in range(n_docs)
    ]


def test_shuffle_size_scales_linearly_with_common_phrases(spark):
    def measure_shuffle_bytes_per_doc(n_docs: int) -> float:
        with measured_traffic(spark) as traffic:
            remove_repeated_passages(
                table(spark, make_docs_with_common_phrases(n_docs))
            ).collect()
        return traffic.shuffled / n_docs

    assert measure_shuffle_bytes_per_doc(3000) < 1.1 * measure_shuffle_bytes_per_doc(
        300
    )


def test_buckets_with_multiple_sorts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SINGLE_SORT_BUCKETS", 3)
    rows = make_docs_with_common_phrases(200)
    rows += [(1000 + doc_id, text[doc_id:] + "!") for doc_id, text in rows]
    result_df = remove_repeated_passages(table(spark, rows), block_bytes=20_000)
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    ]
    assert_same_rows(actual, brute_force(rows, 50))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(1, "a text long enough to have windows, which repeats nothing")],
    ],
)
def test_input_without_duplicates(spark, rows):
    assert_same_rows(
        remove_repeated_passages(table(spark, rows)), brute_force(rows, 50)
    )


def test_query_matches_brute_force_and_scans_text_once(spark, data_root):
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            [(doc["doc_id"], doc["text"]) for doc in docs], 50
        )
    ]
    result_df = queries.repeated_passages(spark, f"{data_root}/sf0.01")
    assert_same_rows(result_df, expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*text", final_plan)) == 1
