"""Test that subtrees of small nodes are built in one pass and yield the same models as level-wise growth."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit
from larder.models import routing
from larder.operators.sampling import stored_draws
from larder.training import blocks, boosting, growth, histograms
from larder.training.blocks import BlockTable
from larder.training.boosting import FitSpec, fit_together
from larder.training.params import BoostingParams
from tests.test_training_traffic import random_table, training_data, use_shards

DEEP_PARAMS = BoostingParams(
    n_estimators=2, max_depth=9, subsample=0.9, colsample_bytree=0.7
)


@pytest.fixture
def passes(monkeypatch) -> list[dict]:
    """Record the summaries requested in each pass over the training data."""
    calls, summarise = [], BlockTable.summarise
    monkeypatch.setattr(
        BlockTable,
        "summarise",
        lambda table, summaries: calls.append(summaries) or summarise(table, summaries),
    )
    return calls


def test_deep_trees_on_small_nodes_take_two_passes_per_round(spark, passes):
    dataset = training_data(stored_draws(random_table(spark, 900, 3, 3)))
    models = dict(
        fit_together(
            dataset, [FitSpec(DEEP_PARAMS), FitSpec(replace(DEEP_PARAMS, max_depth=12))]
        )
    )
    assert [models[i].scorer.forest.depths().max() for i in (0, 1)] == [9, 12]
    assert len(passes) == 2 * DEEP_PARAMS.n_estimators


@pytest.mark.parametrize(
    "n_classes, n_shards, max_rows, max_bins",
    [(3, 2, 900, 256), (2, 2, 300, 300), (3, 7, 300, 8)],
)
def test_subtree_growth_matches_level_wise_growth(
    spark, monkeypatch, passes, n_classes, n_shards, max_rows, max_bins
):
    dataset = training_data(
        stored_draws(random_table(spark, 900, 3, n_classes)), [lit(True), lit(False)]
    )
    params = replace(DEEP_PARAMS, max_depth=7, max_bins=max_bins)
    fit_specs = [
        FitSpec(params),
        FitSpec(replace(params, subsample=1.0, min_child_weight=0.0)),
        FitSpec(params, subset=1),
    ]
    monkeypatch.setattr(growth, "MAX_SUBTREE_ROWS", 1)
    expected = dict(fit_together(dataset, fit_specs))
    assert not any(
        summary.gatherings for summaries in passes for summary in summaries.values()
    )

    monkeypatch.setattr(growth, "MAX_SUBTREE_ROWS", max_rows)
    monkeypatch.setattr(blocks, "FAN_IN", 4)
    use_shards(monkeypatch, n_shards, 1800)
    models = dict(fit_together(dataset, fit_specs))
    assert any(
        summary.gatherings for summaries in passes for summary in summaries.values()
    )
    assert all(models[i].nodes.equals(expected[i].nodes) for i in range(len(fit_specs)))


def test_subtree_rows_are_bounded_per_node_and_per_pass(spark, monkeypatch):
    node_sizes, summarise = [], BlockTable.summarise

    def record_node_sizes(table, summaries):
        subtree_rows = []
        for shared_block in table._cached.collect():
            summaries[0].of(dict(shared_block.seen_by([0]))[0], subtree_rows)
        if subtree_rows:
            node_sizes.append(np.bincount(blocks.Rows.joined(subtree_rows).groups))
        return summarise(table, summaries)

    dataset = training_data(random_table(spark, 3000, 2, 3))
    fit_specs = [FitSpec(BoostingParams(n_estimators=1, max_depth=9, max_bins=16))]
    expected = dict(fit_together(dataset, fit_specs))[0]
    monkeypatch.setattr(BlockTable, "summarise", record_node_sizes)
    monkeypatch.setattr(growth, "MAX_SUBTREE_ROWS", 300)
    monkeypatch.setattr(boosting, "CELLS_PER_PASS", 800)
    assert dict(fit_together(dataset, fit_specs))[0].nodes.equals(expected.nodes)
    assert (
        max(sizes.max() for sizes in node_sizes)
        < 300
        < max(sizes.sum() for sizes in node_sizes)
        <= 800
    )


def test_sparse_and_dense_histograms_produce_same_subtrees(monkeypatch):
    rng = np.random.default_rng(0)
    derivatives = (
        rng.integers(-(2**16), 2**16, 500) << histograms.HESSIAN_BITS
    ) + 2**14
    rows = blocks.Rows(
        rng.integers(2, size=500),
        rng.integers(16, size=(3, 500), dtype=np.uint8),
        derivatives,
    )
    builder = histograms.SubtreeBuilder(
        np.zeros(2, histograms.SMALL_NODE_DTYPE),
        6,
        np.full((1, 3), 14),
        16,
        DEEP_PARAMS,
    )
    expected = builder.completed(rows, None)
    monkeypatch.setattr(histograms, "MAX_DENSE_CELLS", 0)
    assert len(expected) > 20 and np.array_equal(
        builder.completed(rows, None), expected
    )


def test_tree_evaluator_prunes_redundant_splits():
    left = np.array([1, 3, -1, -1, -1])
    split_conditions = np.zeros(5, int), np.array([4, 2, 0, 0, 0]), np.ones(5, bool)
    forest = routing.Forest(np.array([0]), *split_conditions, left, left + (left >= 0))
    evaluator = routing.ColumnarTreeEvaluator(forest, 0, 8, np.array([0, 0, 7, 5, 5]))
    assert evaluator.n_nodes == 3
    assert evaluator.look_up(np.array([[1, 3, 4, 7]], np.uint8)).tolist() == [
        5,
        5,
        7,
        5,
    ]
