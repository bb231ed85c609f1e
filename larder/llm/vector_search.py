"""Exact top-k inner-product search by branch and bound over columnar vectors (de Vries et al. 2002).

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks (a tile) is one unit of
work. Within a tile, scores are accumulated one dimension block at a time. By Cauchy-Schwarz, the remaining dimensions
add at most the product of the two remaining norms, so pairs that cannot reach a query's k-th score are pruned.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from larder.functions.values import column
from larder.llm.arrays import expand_ranges, run_starts
from larder.session import ship_library, get_shuffle_partitions

# Number of vector components per block, and of query-candidate pairs whose partial scores are in memory at once.
BLOCK_VALUES = 2**20
PAIRS_PER_BATCH = 2**19
DIMENSION_BLOCKS = 8
# Switch from a dense matrix to a sparse list of pairs once at most this fraction of pairs remains.
COMPACTION_THRESHOLD = 0.05
_BOUND_EPSILON = 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's top k candidates by integer inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Ties go to the smaller id, and a query with fewer than k candidates returns them all. Rows with a null id, vector or
    component are dropped. Shorter or empty vectors are zero-padded. Duplicate candidate rows can occupy several ranks;
    query rows are deduplicated. Either input may be empty, and other columns are ignored.
    Raises if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    ship_library(spark)
    queries, candidates = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    sizes = [
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    ]
    n_dimensions = max(1, *(width or 0 for _, width in sizes))
    query_blocks, candidate_blocks = (
        math.ceil((n * n_dimensions + 1) / BLOCK_VALUES) for n, _ in sizes
    )
    candidate_blocks = max(
        candidate_blocks,
        math.ceil(spark.sparkContext.defaultParallelism / query_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        other_column: str,
        n_other_blocks: int,
    ):
        distinct = df.groupBy("id", "vector").agg(
            least(count("*"), lit(k)).alias("copies")
        )
        bucketed = distinct.withColumn(
            block_column, pmod(xxhash64("id", "vector"), lit(n_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_column, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        tile_key = ["query_block", "candidate_block"]
        return replicated.repartition(get_shuffle_partitions(spark), *tile_key).groupBy(
            *tile_key
        )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, n_dimensions, k, skip_own_id)

    tiles = group_by_tile(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    ).cogroup(
        group_by_tile(
            candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
        )
    )
    tile_results = tiles.applyInArrow(
        search, "query_id long, query_key long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        desc("score"), "vec_id"
    )
    ranked = tile_results.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    if vectors.dtypes[1][1] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(f"{vector_column} must hold integer vectors; see quantize")
    return vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    n_dimensions: int,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(queries) and len(candidates):
        copies = candidates["copies"].to_numpy()
        ids = np.repeat(candidates["id"].to_numpy(), copies)
        query_ids = queries["id"].to_numpy()
        block = ColumnarVectorBlock(
            np.repeat(_to_matrix(candidates["vector"], n_dimensions), copies, axis=0)
        )
        vectors = _to_matrix(queries["vector"], n_dimensions)
        query_keys = np.array(
            [hash(tuple(vector)) for vector in (2 * vectors).tolist()]
        )
        batch_size = max(1, PAIRS_PER_BATCH // len(ids))
        for offset in range(0, len(vectors), batch_size):
            allowed = (query_ids[offset : offset + batch_size, None] != ids) | (
                not skip_own_id
            )
            query, candidate, score = block.survivors(
                vectors[offset : offset + batch_size], allowed, k
            )
            order = np.lexsort((ids[candidate], -score, query))
            starts = run_starts(query[order])
            top_k = order[
                expand_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
            ]
            query_idx = offset + query[top_k]
            results.append(
                np.stack(
                    [
                        query_ids[query_idx],
                        query_keys[query_idx],
                        ids[candidate[top_k]],
                        score[top_k],
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)),
        names=["query_id", "query_key", "vec_id", "score"],
    )


class ColumnarVectorBlock:
    """Candidate vectors stored by dimension, in descending order of sum of squares so that the bounds tighten early."""

    def __init__(self, vectors: np.ndarray):
        dimension_order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._dimensions = np.array_split(
            dimension_order, min(DIMENSION_BLOCKS, len(dimension_order))
        )
        self._columns = [
            np.ascontiguousarray(vectors[:, dimensions].T)
            for dimensions in self._dimensions
        ]
        self._doubles = [columns.astype(float) for columns in self._columns]
        self._remaining = self._remaining_norms(vectors)

    def survivors(
        self, queries: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, candidate indices and exact scores of the allowed pairs left after pruning.

        The result is a superset of each query's top k.
        """
        remaining = self._remaining_norms(queries)
        score_bound = (
            remaining[0].max() * self._remaining[0].max() * (1 + _BOUND_EPSILON)
        )
        if score_bound >= 2**63:
            raise OverflowError(
                "inner products of these vectors may not fit in 64 bits"
            )
        columns = self._doubles if score_bound < 2**53 else self._columns
        query_columns = [
            queries[:, dimensions].T.astype(columns[0].dtype)
            for dimensions in self._dimensions
        ]

        def add_block(
            scores: np.ndarray, block: int, query: np.ndarray, candidate: np.ndarray
        ) -> np.ndarray:
            return scores + (
                query_columns[block][:, query] * columns[block][:, candidate]
            ).sum(axis=0)

        def compute_cutoff(partial: np.ndarray, n_scored: int) -> np.ndarray:
            """Return a lower bound on each query's k-th score by fully scoring its current top k allowed candidates."""
            if partial.shape[1] <= k:
                return np.full(len(partial), -np.inf)
            query = np.arange(len(partial))[:, None]
            top_k = np.argpartition(np.where(allowed, partial, -np.inf), -k, axis=1)[
                :, -k:
            ]
            scores = partial[query, top_k]
            for block in range(n_scored, len(query_columns)):
                scores = add_block(scores, block, query, top_k)
            return (
                np.where(allowed[query, top_k], scores, -np.inf).min(axis=1)
                - _BOUND_EPSILON * score_bound
            )

        partial, cutoff = np.zeros(allowed.shape, columns[0].dtype), np.full(
            len(queries), -np.inf
        )
        for n_scored in range(1, len(query_columns) + 1):
            partial += query_columns[n_scored - 1].T @ columns[n_scored - 1]
            if n_scored % 2:
                cutoff = np.maximum(cutoff, compute_cutoff(partial, n_scored))
            active = allowed & (
                partial + np.outer(remaining[n_scored], self._remaining[n_scored])
                >= cutoff[:, None]
            )
            if np.count_nonzero(active) <= COMPACTION_THRESHOLD * active.size:
                break

        query, candidate = np.nonzero(active)
        scores = partial[query, candidate]
        for block in range(n_scored, len(query_columns)):
            scores = add_block(scores, block, query, candidate)
            keep_mask = (
                scores
                + remaining[block + 1][query] * self._remaining[block + 1][candidate]
                >= cutoff[query]
            )
            query, candidate, scores = (
                query[keep_mask],
                candidate[keep_mask],
                scores[keep_mask],
            )
        return query, candidate, scores.astype(np.int64)

    def _remaining_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Return suffix norms: row b holds each vector's norm over dimension blocks b and later."""
        squared_norms = [
            np.square(vectors[:, dimensions], dtype=float).sum(axis=1)
            for dimensions in self._dimensions
        ]
        return np.sqrt(
            np.cumsum([np.zeros(len(vectors)), *reversed(squared_norms)], axis=0)[::-1]
        )


def _to_matrix(vectors: pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dimensions), np.int64)
    matrix[
        np.arange(n_dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix
