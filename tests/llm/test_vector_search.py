import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from larder.llm import queries, vector_search
from larder.llm.statements import NEAREST_EMBEDDINGS_SQL
from larder.llm.vector_search import ColumnarVectorBlock, quantize, top_k_search
from tests.compare import assert_matches_sql, assert_same_rows, open_tables
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<long>"


def brute_force(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    def filter_valid(records: list[tuple]) -> list[tuple]:
        return [
            (n, tuple(vector))
            for n, vector in records
            if n is not None and vector is not None and None not in vector
        ]

    neighbors = []
    for query_id, query in set(filter_valid(query_rows)):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in filter_valid(rows)
            if n != query_id
        )
        neighbors += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scores[:k], 1)
        ]
    return neighbors


def test_multiple_tiles_with_ties_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 500)
    rows = list(enumerate(np.random.default_rng(0).integers(-2, 3, (400, 12)).tolist()))
    edge_cases = [
        (500, None),
        (501, [1, None]),
        (502, []),
        (503, [9, 9]),
        (None, [9] * 12),
    ]
    edge_cases += [(504, [3] * 12)] * 7 + [(504, [-3] * 12)]
    query_rows = rows[::5] + edge_cases
    rows = rows + edge_cases
    result_df = top_k_search(
        table(spark, query_rows, SCHEMA), table(spark, rows, SCHEMA), 5
    )
    assert_same_rows(result_df, brute_force(query_rows, rows, 5))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1])], [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]],
)
def test_few_candidates_and_scores_beyond_double_precision(spark, rows):
    vectors_df = table(spark, rows, SCHEMA)
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 5), brute_force(rows, rows, 5)
    )


@pytest.mark.parametrize("decay", [1.0, 0.9])
def test_bounds_prune_most_pairs_and_preserve_top_k(decay):
    vectors = (
        np.random.default_rng(1).normal(size=(5000, 64)) * 100 * decay ** np.arange(64)
    ).astype(np.int64)
    query_vectors = vectors[:20]
    all_scores = vectors[:20] @ vectors.T
    query_idx, candidate_idx, scores = ColumnarVectorBlock(vectors).survivors(
        query_vectors, np.ones(all_scores.shape, bool), 5
    )
    assert (
        len(scores) < 0.02 * all_scores.size
        and (scores == all_scores[query_idx, candidate_idx]).all()
    )
    for i, row in enumerate(all_scores):
        assert sorted(scores[query_idx == i])[-5:] == sorted(row)[-5:]


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = list(
        enumerate([[0.5, -0.001], [math.nan], [1.0, -math.inf], [None, 1.0], None, []])
    )
    vectors_df = table(spark, rows, "vec_id long, embedding array<float>")
    result_df = vectors_df.select("vec_id", quantize(col("embedding"), 256))
    assert [vector for _, vector in sorted(result_df.collect())] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_query_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        open_tables(data_dir),
        NEAREST_EMBEDDINGS_SQL,
    )
