from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, xxhash64

from larder.models.routing import softmax
from larder.operators.sampling import stored_draws
from larder.sources.tables import create_local_df
from larder.training import blocks, boosting, data, histograms
from larder.training.blocks import BlockTable
from larder.training.boosting import FitSpec, fit_model, fit_resumable, fit_together
from larder.training.data import TrainingData
from larder.training.estimator import BoostedTreesClassifier
from larder.training.params import BoostingParams
from larder.training.refresh import refresh_leaves
from tests.builders import INF, NAN, ReferenceScorer, random_model
from tests.compare import assert_same_rows
from tests.traffic import measured_traffic

FEATURE_NAMES = ("x", "y", "z")
SCHEMA = "x double, y double, z double, label int"
SMALL_PARAMS = BoostingParams(n_estimators=4, max_depth=3, learning_rate=0.3)
SUBSAMPLED_PARAMS = replace(SMALL_PARAMS, subsample=0.7, colsample_bytree=0.7)


def noisy_rows(n_rows: int = 600, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate a (3, n_rows) feature matrix with NaNs and infinities, and noisy three-class labels derived from it."""
    rng = np.random.default_rng(seed)
    values = rng.uniform(0, 50, (3, n_rows))
    labels = np.digitize(values[0] + values[1] / 2 + rng.normal(0, 4, n_rows), [30, 45])
    values[1, rng.random(n_rows) < 0.1] = NAN
    values[2, :4] = INF, -INF, INF, 1e308
    return values, labels


def as_table(spark, values, labels):
    return create_local_df(spark, zip(*values.tolist(), labels.tolist()), SCHEMA)


def brute_force_tree(
    values, edges, gradient, hessian, node_mask, depth, params
) -> np.ndarray:
    """Fit a tree on unbinned rows by trying every threshold and missing-value direction; return per-row leaf values."""

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + params.reg_lambda)

    candidate_splits = (
        node_mask & np.where(np.isnan(column), missing_left, column < edge)
        for column, column_edges in zip(values, edges)
        for edge in column_edges
        for missing_left in (False, True)
    )
    valid_splits = [
        left
        for left in candidate_splits
        if min(hessian @ left, hessian @ (node_mask & ~left)) >= params.min_child_weight
    ]
    left = max(
        valid_splits,
        key=lambda mask: score_node(mask) + score_node(node_mask & ~mask),
        default=None,
    )
    if (
        depth == 0
        or left is None
        or score_node(left) + score_node(node_mask & ~left) <= score_node(node_mask)
    ):
        return (
            node_mask
            * -params.learning_rate
            * gradient[node_mask].sum()
            / (hessian[node_mask].sum() + params.reg_lambda)
        )
    child_masks = left, node_mask & ~left
    return sum(
        brute_force_tree(values, edges, gradient, hessian, mask, depth - 1, params)
        for mask in child_masks
    )


@pytest.mark.parametrize("n_classes", [2, 3])
def test_fit_matches_brute_force_boosting(spark, n_classes):
    values, labels = noisy_rows()
    labels = np.minimum(labels, n_classes - 1)
    params = replace(SMALL_PARAMS, n_estimators=3)
    dataset = TrainingData(as_table(spark, values, labels), FEATURE_NAMES, "label")
    scores = np.zeros((n_classes, len(labels)))
    root_mask = np.ones(len(labels), bool)
    for _ in range(params.n_estimators):
        probability = softmax(scores, axis=0)
        for class_code in [1] if n_classes == 2 else range(n_classes):
            p = probability[class_code]
            derivatives = p - (labels == class_code), (
                1 if n_classes == 2 else 2
            ) * p * (1 - p)
            scores[class_code] += brute_force_tree(
                values, dataset.binning().edges, *derivatives, root_mask, 3, params
            )
    ((_, model),) = fit_together(dataset, [FitSpec(params)])
    assert model.scorer.scores(values) == pytest.approx(scores.T, abs=1e-3)


def test_deep_tree_leaves_are_newton_steps_from_all_previous_trees(spark):
    df = as_table(spark, *noisy_rows())
    model = fit_model(df, FEATURE_NAMES, "label", replace(SMALL_PARAMS, max_depth=8))
    refitted = refresh_leaves(model, df, "label", SMALL_PARAMS.learning_rate).model
    assert model.scorer.forest.depths().max() == 8
    assert model.scorer.leaf_values == pytest.approx(
        refitted.scorer.leaf_values, abs=1e-3
    )
    values, labels = noisy_rows(seed=1)
    assert np.mean(model.scorer.predictions(values) == labels) > 0.75


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    values, labels = noisy_rows()
    expected = fit_model(
        as_table(spark, values, labels), FEATURE_NAMES, "label", SUBSAMPLED_PARAMS
    )
    # Override the limits so a small table exercises the large-table code paths.
    monkeypatch.setattr(data, "MAX_SHARD_ROWS", 130)
    monkeypatch.setattr(blocks, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_SHARD", 0)
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_ROW", 1)
    monkeypatch.setattr(blocks, "CELLS_PER_PART", 1000)
    monkeypatch.setattr(boosting, "CELLS_PER_PASS", 4000)
    reordered_df = as_table(spark, values[:, ::-1], labels[::-1]).repartition(3)
    assert fit_model(
        reordered_df, FEATURE_NAMES, "label", SUBSAMPLED_PARAMS
    ).nodes.equals(expected.nodes)


def test_batched_fits_match_standalone_fits(spark):
    df = as_table(spark, *noisy_rows())
    dataset = TrainingData(
        df, FEATURE_NAMES, "label", subsets=[col("z") < 25, lit(False)]
    )
    one_round_params = replace(SMALL_PARAMS, n_estimators=1)
    models = dict(
        fit_together(
            dataset,
            [
                FitSpec(SMALL_PARAMS, features=["y", "x"]),
                FitSpec(one_round_params),
                FitSpec(one_round_params, subset=1),
            ],
        )
    )
    assert models[0].nodes.equals(
        fit_model(df.filter("z < 25"), ["y", "x"], "label", SMALL_PARAMS).nodes
    )
    assert not models[2].scorer.leaf_values.any()


def test_separate_and_shared_passes_produce_same_models(spark, monkeypatch):
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_SHARD", 0)
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_ROW", 8)
    df = stored_draws(as_table(spark, *noisy_rows()))
    dataset = TrainingData(
        df, FEATURE_NAMES, "label", subsets=[col("z") < 25, col("z") > 9, lit(False)]
    )
    specs = [
        FitSpec(SMALL_PARAMS),
        FitSpec(replace(SUBSAMPLED_PARAMS, max_depth=5)),
        FitSpec(SUBSAMPLED_PARAMS, subset=1),
        FitSpec(SMALL_PARAMS, subset=2),
    ]
    batched_models = dict(fit_together(dataset, specs))
    standalone_models = [dict(fit_together(dataset, [spec]))[0] for spec in specs]
    assert all(
        standalone_models[i].nodes.equals(batched_models[i].nodes)
        for i in range(len(specs))
    )


def test_fits_on_same_rows_do_not_duplicate_block_data(spark):
    dataset = TrainingData(as_table(spark, *noisy_rows()), FEATURE_NAMES, "label")
    with dataset.blocks([dataset.binning()]) as single_fit, dataset.blocks(
        [dataset.binning()] * 12
    ) as multi_fit:
        sizes = [
            block_table._blocks.agg(F.sum(length("payload"))).first()[0]
            for block_table in (single_fit, multi_fit)
        ]
    assert sizes[1] < 1.1 * sizes[0]


@pytest.mark.parametrize("n_rows", [600, 30_000])
def test_binning_yields_256_balanced_bins_regardless_of_row_count(spark, n_rows):
    values, labels = noisy_rows(n_rows)
    binning = TrainingData(
        as_table(spark, values, labels), FEATURE_NAMES, "label"
    ).binning()
    ranks = np.searchsorted(np.sort(values[0]), binning.edges[0])
    assert (
        binning.n_bins == 256
        and np.abs(ranks - n_rows * np.arange(254) // 254).max() <= n_rows / 256 / 8
    )


def test_round_stops_early_when_no_node_can_split(spark, monkeypatch):
    passes, summarise = [], BlockTable.summarise
    monkeypatch.setattr(
        BlockTable, "summarise", lambda *args: passes.append(1) or summarise(*args)
    )
    rows = [(float(label), 0.0, 0.0, label) for label in (0, 1)] * 50
    fit_model(
        create_local_df(spark, rows, SCHEMA),
        FEATURE_NAMES,
        "label",
        replace(SMALL_PARAMS, max_depth=12),
    )
    assert len(passes) == 2 * SMALL_PARAMS.n_estimators


def test_cache_eviction_does_not_change_model(spark, monkeypatch):
    df = as_table(spark, *noisy_rows())
    expected = fit_model(df, FEATURE_NAMES, "label", SMALL_PARAMS)
    summarise = BlockTable.summarise

    def clear_cache_and_summarise(self, summaries):
        spark.catalog.clearCache()
        return summarise(self, summaries)

    monkeypatch.setattr(BlockTable, "summarise", clear_cache_and_summarise)
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_SHARD", 0)
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_ROW", 1)
    assert fit_model(df, FEATURE_NAMES, "label", SMALL_PARAMS).nodes.equals(
        expected.nodes
    )


def test_blocks_recover_from_last_checkpoint_and_subsequent_updates(spark, monkeypatch):
    df = as_table(spark, *noisy_rows())
    jsc = spark.sparkContext._jsc
    existing_rdd_ids = set(jsc.getPersistentRDDs())
    expected = fit_model(df, FEATURE_NAMES, "label", SMALL_PARAMS)
    summarise = BlockTable.summarise

    def unpersist_and_summarise(self, summaries):
        for rdd_id, rdd in jsc.getPersistentRDDs().items():
            if rdd_id not in existing_rdd_ids:
                rdd.unpersist(True)
        return summarise(self, summaries)

    monkeypatch.setattr(blocks, "REWRITE_COST_PER_SHARD", 0)
    monkeypatch.setattr(blocks, "REWRITES_PER_CHECKPOINT", 2)
    assert fit_model(df, FEATURE_NAMES, "label", SMALL_PARAMS).nodes.equals(
        expected.nodes
    )
    assert set(jsc.getPersistentRDDs()) <= existing_rdd_ids
    monkeypatch.setattr(BlockTable, "summarise", unpersist_and_summarise)
    assert fit_model(df, FEATURE_NAMES, "label", SMALL_PARAMS).nodes.equals(
        expected.nodes
    )


def test_large_shard_passes_do_not_evaluate_finished_trees_or_write_tables(
    spark, monkeypatch
):
    finished_counts = []
    summarise = BlockTable.summarise

    def record_and_summarise(block_table, summaries):
        finished_counts.append(summaries[0].trees.n_finished)
        return summarise(block_table, summaries)

    monkeypatch.setattr(BlockTable, "summarise", record_and_summarise)
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_SHARD", 0)
    monkeypatch.setattr(
        blocks, "ScratchFolder", lambda *args: pytest.fail("the blocks were written")
    )
    fit_model(as_table(spark, *noisy_rows()), FEATURE_NAMES, "label", SMALL_PARAMS)
    assert set(finished_counts) == {0}


@pytest.mark.parametrize("n_classes, max_bins", [(2, 256), (3, 300)])
def test_columnar_traversal_and_row_routing_produce_same_sums(
    spark, monkeypatch, n_classes, max_bins
):
    summarise = BlockTable.summarise

    def compare_and_summarise(block_table, summaries):
        ((_, block),) = block_table._cached.first().seen_by([0])
        row_routing_sums = summaries[0].of(block)
        with monkeypatch.context() as patch:
            patch.setattr(histograms, "MIN_WALKED_ROWS", 0)
            assert all(map(np.array_equal, summaries[0].of(block), row_routing_sums))
        return summarise(block_table, summaries)

    monkeypatch.setattr(BlockTable, "summarise", compare_and_summarise)
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_SHARD", 1500)
    values, labels = noisy_rows()
    df = as_table(spark, values, np.minimum(labels, n_classes - 1))
    fit_model(df, FEATURE_NAMES, "label", replace(SUBSAMPLED_PARAMS, max_bins=max_bins))


def measure_collected_bytes(
    dataset: TrainingData, specs: list[FitSpec], n_shards: int, monkeypatch
) -> int:
    monkeypatch.setattr(data, "MIN_SHARD_ROWS", 10**9)
    monkeypatch.setattr(
        data, "MAX_SHARD_ROWS", len(specs) * dataset.n_rows[0] // n_shards
    )
    dataset.binning()
    with measured_traffic(dataset.spark) as traffic:
        dict(fit_together(dataset, specs))
    return traffic.collected


@pytest.mark.parametrize("n_features, n_fits", [(32, 1), (8, 4)])
def test_histogram_bytes_sent_to_driver_do_not_grow_with_shard_count(
    spark, monkeypatch, n_features, n_fits
):
    names = [f"x{i}" for i in range(n_features)]
    feature_cols = (
        xxhash64("id", lit(name)).cast("double").alias(name) for name in names
    )
    dataset = TrainingData(
        spark.range(8000).select(*feature_cols, expr("id % 5 AS label")), names, "label"
    )
    specs = [FitSpec(BoostingParams(n_estimators=2, max_depth=2))] * n_fits
    assert measure_collected_bytes(
        dataset, specs, 8, monkeypatch
    ) <= measure_collected_bytes(dataset, specs, 2, monkeypatch)


@pytest.mark.parametrize(
    "figures",
    [
        np.array([[0, -1, 2**63 - 1], [-(2**63), 1, 2**31]]),
        np.array([[-5, 7, -(2**31)]], np.int32),
        np.array([[0.1, -1e300, INF]] * 3),
        np.empty((2, 0), np.int64),
    ],
)
def test_sums_round_trip_through_compression(figures):
    sums = blocks.Sums(np.array([0, 300, 2**30], np.int32)[: figures.shape[1]], figures)
    assert all(
        map(
            np.array_equal,
            blocks._expanded(
                blocks._compress_message(blocks.Message(0, 0, sums))
            ).payload,
            sums,
        )
    )


def test_resumed_fit_produces_same_model_without_repeating_passes(
    spark, tmp_path, monkeypatch
):
    dataset = TrainingData(
        stored_draws(as_table(spark, *noisy_rows())), FEATURE_NAMES, "label"
    )
    ((_, uninterrupted_model),) = fit_together(dataset, [FitSpec(SUBSAMPLED_PARAMS)])
    passes, summarise = [], BlockTable.summarise
    monkeypatch.setattr(
        BlockTable, "summarise", lambda *args: passes.append(1) or summarise(*args)
    )
    assert (
        fit_resumable(
            dataset, SUBSAMPLED_PARAMS, str(tmp_path), stop_after=2
        ).scorer.n_rounds
        == 2
    )
    (tmp_path / "round-99999999").mkdir()
    assert fit_resumable(dataset, SUBSAMPLED_PARAMS, str(tmp_path)).nodes.equals(
        uninterrupted_model.nodes
    )
    assert len(passes) == SUBSAMPLED_PARAMS.n_estimators * SUBSAMPLED_PARAMS.max_depth
    with pytest.raises(ValueError, match="other data or settings"):
        fit_resumable(dataset, SMALL_PARAMS, str(tmp_path))


def test_split_can_isolate_missing_values(spark):
    labelled_values = [
        (1.0, 10),
        (2.0, 10),
        (INF, 10),
        (None, -3),
        (NAN, -3),
        (1.0, None),
    ]
    rows = [(value, 0.0, None, label) for value, label in labelled_values] * 20
    model = fit_model(
        create_local_df(spark, rows, SCHEMA),
        FEATURE_NAMES,
        "label",
        replace(SMALL_PARAMS, max_depth=1),
    )
    assert model.scorer.predictions(
        np.array([[NAN, 0, 0], [1, 0, 0], [INF, 0, 0]]).T
    ).tolist() == [-3, 10, 10]


def test_rejects_invalid_labels_and_params(spark):
    df = create_local_df(spark, [(1.0, 1.0, 1.0, 7)], SCHEMA)
    with pytest.raises(ValueError, match="between 2 and"):
        fit_model(df, FEATURE_NAMES, "label")
    with pytest.raises(ValueError, match="outside the classes"):
        fit_model(df, FEATURE_NAMES, "label", classes=[0, 1])
    with pytest.raises(ValueError):
        BoostingParams(subsample=0)


def test_refreshed_leaves_match_row_by_row_refit(spark, monkeypatch):
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_SHARD", 0)
    monkeypatch.setattr(blocks, "REWRITE_COST_PER_ROW", 1)
    values, labels = noisy_rows(60)
    model = random_model(1, FEATURE_NAMES, n_classes=3, n_rounds=4)
    reference_scorer = ReferenceScorer(model)
    scores = np.zeros((3, 60))
    expected = []
    leaves_per_row = [
        reference_scorer.leaves(dict(zip(FEATURE_NAMES, row))) for row in values.T
    ]
    for boost_round in range(4):
        probability = softmax(scores, axis=0)
        for leaf in model.nodes.to_pylist():
            if leaf["boost_round"] == boost_round and leaf["left_no"] < 0:
                class_code = leaf["class_code"]
                leaf_mask = np.array([leaf in leaves for leaves in leaves_per_row])
                p = probability[class_code, leaf_mask]
                value = (
                    0.1
                    * ((labels[leaf_mask] == class_code) - p).sum()
                    / (1 + (2 * p * (1 - p)).sum())
                )
                scores[class_code, leaf_mask] += value
                expected.append(
                    (
                        boost_round,
                        class_code,
                        leaf["node_no"],
                        leaf_mask.sum(),
                        float(value),
                    )
                )
    assert_same_rows(
        refresh_leaves(model, as_table(spark, values, labels), "label").leaves, expected
    )


def test_estimator_works_in_saved_ml_pipeline(spark, tmp_path):
    df = as_table(spark, *noisy_rows())
    classifier = BoostedTreesClassifier(n_estimators=50, max_depth=3, learning_rate=0.5)
    Pipeline(stages=[classifier]).fit(df, {classifier.n_estimators: 3}).save(
        str(tmp_path / "fitted")
    )
    pipeline_model = PipelineModel.load(str(tmp_path / "fitted"))
    assert pipeline_model.stages[0].ensemble.scorer.n_rounds == 3
    assert (
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
            pipeline_model.transform(df)
        )
        > 0.75
    )
