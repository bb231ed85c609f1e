import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from larder.llm import bucket_links, jaccard_join, queries
from larder.llm.components import connected_components
from larder.llm.jaccard_join import JaccardJoin
from larder.llm.pigeonhole import PigeonholeScheme
from larder.operators import joins
from larder.session import session_settings
from larder.sources.filesystem import Location
from larder.workspace import shared_root
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, table, random_words
from tests.traffic import measured_traffic


def find_similar_pairs(
    rows: list[tuple], n: int, percent: int
) -> tuple[list[set], list[tuple[int, int]]]:
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for _, text in rows
    ]
    sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized
    ]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    return sets, [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 100 * overlap >= percent * len(sets[a] | sets[b])
    ]


def brute_force(rows: list[tuple], n: int = 5, percent: int = 80) -> list[tuple]:
    sets, pairs = find_similar_pairs(rows, n, percent)
    clusters = [{i} for i in range(len(rows))]
    for a, b in pairs:
        clusters[a] |= clusters[b]
        for member in clusters[b]:
            clusters[member] = clusters[a]
    ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    ]
    return [
        (rows[i][0], len(sets[i]), min(ids[i], default=None), len(clusters[i]))
        for i in range(len(rows))
    ]


def edge_case_corpus() -> list[tuple]:
    rng, texts = random.Random(9), []
    for size in (8, 13, 30, 60, 100, 400):
        words = random_words(rng, size)
        for _ in range(12):
            texts.append(" ".join(words))
            edit_pos = rng.choice([0, len(words), rng.randrange(len(words))])
            words[edit_pos : edit_pos + rng.randrange(2)] = random_words(
                rng, rng.randrange(1 + size // 12) + 1
            )
    base = random_words(rng, 24)
    long_text = random_text(rng, 30_000)
    texts += [" ".join(base[:n]) for n in (24, 20, 16, 9, 8)] + [
        long_text,
        long_text[:-20_000],
        long_text[:90_000],
    ]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\x0btwo ",
        "one\xa0two",
        "É a",
        "é A",
        "a " * 7,
        "a " * 5,
        "a " * 4,
    ]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], "same id, other text"),
        (None, texts[2]),
        (None, "nameless"),
    ]
    return rows + [(2000, "")] * 2


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([50, 80, 90, 100]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature_regardless_of_costs(
    n_shared, split_ratio, percent, seed
):
    rng = np.random.default_rng(seed)
    n_different = n_shared * 100 // percent - n_shared
    tokens = rng.integers(0, 2**64, n_shared + n_different, np.uint64)
    split_index = round(split_ratio * n_different)
    smaller, larger = sorted(
        [tokens[: n_shared + split_index], tokens[split_index:]], key=len
    )
    assume(len(smaller))
    scheme = PigeonholeScheme(percent)
    indexed = {
        *scheme.subsets(smaller)[0].tolist(),
        *scheme.neighbourhood(smaller).tolist(),
    }
    costs = {
        key: int(rng.integers(9)) + 99 * (key in indexed)
        for key in np.concatenate(scheme.subsets(larger)).tolist()
    }
    assert indexed & set(np.concatenate(scheme.probes(larger, costs)).tolist())


def test_probe_allocation_avoids_hot_segments():
    tokens = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
    scheme = PigeonholeScheme(80)
    hot_key_costs = dict.fromkeys(scheme.subsets(tokens)[0][:20].tolist(), 1000)
    assert not hot_key_costs.keys() & set(
        scheme.probes(tokens, hot_key_costs)[0].tolist()
    )


@pytest.mark.parametrize("n_near_copies", [0, 500])
def test_disjoint_sets_are_not_candidates(n_near_copies):
    rng = np.random.default_rng(1)
    scheme = PigeonholeScheme(80)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in range(450, 700, 5)]
    key_counts = Counter(
        key for tokens in sets for key in scheme.subsets(tokens)[0].tolist()
    )
    for tokens in sets:
        own_keys, lower_keys = (keys.tolist() for keys in scheme.subsets(tokens))
        other_key_counts = key_counts - Counter(own_keys)
        costs = {
            key: n_near_copies
            for key in own_keys + lower_keys
            if key not in other_key_counts
        }
        assert not other_key_counts.keys() & set(
            scheme.probes(tokens, costs)[0].tolist()
        )


def test_clusters_match_brute_force(spark):
    rows = edge_case_corpus()
    assert_same_rows(JaccardJoin().classes(table(spark, rows)), brute_force(rows))


@pytest.mark.parametrize("cell_weight", [bucket_links.CELL_WEIGHT, 200])
def test_dense_small_vocabulary_matches_brute_force(spark, monkeypatch, cell_weight):
    monkeypatch.setattr(bucket_links, "CELL_WEIGHT", cell_weight)
    rng = random.Random(10)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 12))))
        for n in range(400)
    ]
    assert_same_rows(
        JaccardJoin(n_words=1, percent=75).classes(table(spark, rows)),
        brute_force(rows, 1, 75),
    )


def test_link_counts_match_brute_force_when_tiles_span_batches(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "CELL_WEIGHT", 500)
    monkeypatch.setattr(bucket_links, "VISITING_CELLS", 1)
    rows = edge_case_corpus()
    degrees = Counter(
        node for pair in find_similar_pairs(rows, 5, 80)[1] for node in pair
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = JaccardJoin().link_counts(table(spark, rows)).collect()
    assert_same_rows(actual, [(row[0], degrees[i]) for i, row in enumerate(rows)])


def test_large_near_duplicate_cluster_is_linked_by_representatives_only(
    spark, monkeypatch
):
    captured_plans = []
    original_planner = bucket_links._trips
    monkeypatch.setattr(bucket_links, "CELL_WEIGHT", 5000)

    def planner_spy(*args, **kwargs):
        captured_plans.append(original_planner(*args, **kwargs))
        return captured_plans[-1]

    monkeypatch.setattr(bucket_links, "_trips", planner_spy)
    base = random_words(random.Random(11), 150)
    rows = [
        (n, " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]]))
        for n in range(900)
    ]
    assert_same_rows(
        JaccardJoin().classes(table(spark, rows)),
        [(n, 146, 0, 900) for n in range(900)],
    )
    assert captured_plans[0].isEmpty()


def test_texts_in_small_clusters_are_shuffled_only_four_times(spark, tmp_path):
    rng, rows = random.Random(15), []
    for first_id in range(0, 40, 2):
        # Synthetic test data: very long random words do not compress, so they dominate the shuffle size.
        base = [rng.randbytes(1000).hex() for _ in range(50)]
        rows += [(first_id, " ".join(base)), (first_id + 1, " ".join(base[1:]))]
    table(spark, rows).write.parquet(path := str(tmp_path / "docs"))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured_traffic(spark) as metrics:
        actual = JaccardJoin().classes(spark.read.parquet(path)).collect()
    assert_same_rows(actual, [(n, 46 - n % 2, n - n % 2, 2) for n in range(40)])
    assert metrics.shuffled < 4.5 * sum(len(text) for _, text in rows)


def test_large_clusters_sharing_buckets_match_brute_force_when_salted(
    spark, monkeypatch
):
    monkeypatch.setattr(bucket_links, "CELL_WEIGHT", 600)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    rng = random.Random(14)
    shared = random_words(rng, 44)
    suffixes = [random_words(rng, 6) for _ in range(3)]
    texts = [
        [f"opening{n}", *shared, *suffix] for suffix in suffixes for n in range(40)
    ]
    texts += [
        [*shared, *suffixes[0][:4]],
        [*shared, *suffixes[0], *shared[-4:], *suffixes[1]],
        shared[:30],
    ]
    rows = list(zip(rng.sample(range(999), len(texts)), map(" ".join, texts)))
    expected = brute_force(rows)
    assert {size for *_, size in expected} == {82, 40, 1}
    assert_same_rows(JaccardJoin().classes(table(spark, rows)), expected)


def test_candidate_pairs_exclude_pairs_within_a_large_cluster(spark):
    n_cells = 200_000
    cells_df = spark.range(-2, n_cells).selectExpr(
        "id AS cell", "struct(1.0 AS weight, id AS cell) AS end"
    )
    label_expr = "CASE cell WHEN -2 THEN NULL WHEN -1 THEN 8 ELSE 7 END AS label"
    signatures_df = cells_df.selectExpr(
        "*",
        "1 AS signature",
        label_expr,
        "cell AS old_cell",
        "explode(array(true, false)) AS holds",
    )
    assert (
        bucket_links._unresolved_candidate_pairs(signatures_df).count()
        == 4 * n_cells + 2
    )


def test_dedup_keeps_one_full_row_per_cluster(spark):
    rows = edge_case_corpus()
    docs_df = table(spark, rows)
    deduped_df = JaccardJoin().keep_one_per_class(docs_df)
    canonical = [
        (row, result[3])
        for row, result in zip(rows, brute_force(rows))
        if result[0] == result[2]
    ]
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        *(row for row, size in canonical if size == 1),
        *{row for row, size in canonical if size > 1},
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_texts_without_near_duplicates_are_hashed_once_regardless_of_id(
    spark, monkeypatch
):
    n_hashed = spark.sparkContext.accumulator(0)
    hash_shingles = jaccard_join.shingle_hashes

    def shingle_hashes_spy(texts, n_words):
        n_hashed.add(len(texts))
        return hash_shingles(texts, n_words)

    monkeypatch.setattr(jaccard_join, "shingle_hashes", shingle_hashes_spy)
    rng = random.Random(16)
    rows = [
        (doc_id, random_text(rng, 400)) for doc_id in [*range(20), 3, 3, None, None]
    ]
    rows += [
        rows[0],
        (50, rows[1][1]),
        (None, rows[2][1].upper()),
        (51, None),
        (52, ""),
    ]
    assert_same_rows(JaccardJoin().classes(table(spark, rows)), brute_force(rows))
    assert n_hashed.value == len(rows)
    assert not [
        name
        for name in Location(spark, shared_root(spark)).names()
        if name.startswith("census")
    ]


def test_empty_table(spark):
    assert JaccardJoin().classes(table(spark, [])).isEmpty()


def test_connected_components_on_long_path_graph(spark):
    path = random.Random(12).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*zip(path, path[1:]), (300, 301), (301, 300), (400, 400)], "a long, b long"
    )
    assert_same_rows(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 200)), (301, 300)],
    )


def test_query_matches_brute_force(spark, data_root):
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet").to_pylist()
    expected = brute_force([(doc["doc_id"], doc["text"]) for doc in docs])
    assert_same_rows(queries.near_duplicates(spark, f"{data_root}/sf0.01"), expected)
