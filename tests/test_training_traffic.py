"""Test that histograms stay on the executors and yield the same models as driver-side split finding."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from larder.operators.sampling import stored_draws
from larder.training import blocks, boosting, data
from larder.training.blocks import BlockTable
from larder.training.boosting import FitSpec, fit_model, fit_together
from larder.training.data import TrainingData
from larder.training.params import BoostingParams
from larder.training.refresh import refresh_leaves
from tests.traffic import measured_traffic

ONE_ROUND_PARAMS = BoostingParams(n_estimators=1, max_depth=3)


def random_table(spark, n_rows: int, n_features: int, n_classes: int) -> DataFrame:
    feature_exprs = (
        f"double(nullif(pmod(xxhash64(id, {i}), 300), 0)) AS x{i}"
        for i in range(n_features)
    )
    return spark.range(n_rows, numPartitions=2).selectExpr(
        *feature_exprs, f"int(id % {n_classes}) AS label"
    )


def training_data(df: DataFrame, subsets=()) -> TrainingData:
    return TrainingData(
        df,
        [name for name in df.columns if name.startswith("x")],
        "label",
        subsets=subsets,
    )


def use_shards(monkeypatch, n_shards: int, n_rows: int) -> None:
    monkeypatch.setattr(data, "MIN_SHARD_ROWS", 10**9)
    monkeypatch.setattr(data, "MAX_SHARD_ROWS", n_rows // n_shards + 1)


def assert_collected_bytes_independent_of_bins(
    dataset: TrainingData, fit_specs: list[FitSpec], monkeypatch
) -> None:
    use_shards(monkeypatch, 6, sum(dataset.n_rows[spec.subset] for spec in fit_specs))
    collected_bytes = {}
    for max_bins in (8, 256):
        dataset.binning(max_bins=max_bins)
        with measured_traffic(dataset.spark) as stats:
            dict(
                fit_together(
                    dataset,
                    [
                        replace(spec, params=replace(spec.params, max_bins=max_bins))
                        for spec in fit_specs
                    ],
                )
            )
        collected_bytes[max_bins] = stats.collected
    assert collected_bytes[256] < 1.3 * collected_bytes[8]


def test_fit_on_wide_table_collects_no_histograms(spark, monkeypatch):
    dataset = training_data(random_table(spark, 2000, n_features=64, n_classes=10))
    assert_collected_bytes_independent_of_bins(
        dataset, [FitSpec(ONE_ROUND_PARAMS)], monkeypatch
    )


@pytest.mark.parametrize(
    "n_shards, limits",
    [
        (6, {}),
        (7, {"FAN_IN": 2}),
        (6, {"MAX_REREAD_CELLS": 1}),
        (4, {"MAX_COLLECTED_BYTES": 100_000}),
    ],
)
def test_executor_side_split_finding_matches_driver_side(
    spark, monkeypatch, n_shards, limits
):
    dataset = training_data(
        stored_draws(random_table(spark, 900, 3, 3)), [lit(True), lit(False)]
    )
    deep_params = BoostingParams(n_estimators=2, max_depth=5, subsample=0.9)
    fit_specs = [
        FitSpec(deep_params),
        FitSpec(ONE_ROUND_PARAMS),
        FitSpec(ONE_ROUND_PARAMS, subset=1),
    ]
    expected = dict(fit_together(dataset, fit_specs))
    use_shards(monkeypatch, n_shards, 1800)
    for name, limit in limits.items():
        monkeypatch.setattr(blocks, name, limit)
    models = dict(fit_together(dataset, fit_specs))
    assert all(models[i].nodes.equals(expected[i].nodes) for i in range(len(fit_specs)))


def test_multi_block_and_single_block_shards_produce_same_model(spark, monkeypatch):
    n_rows = 3 * blocks.BLOCK_ROWS
    dataset = training_data(random_table(spark, n_rows, 2, 3))
    models = []
    for n_shards in (2, 6):
        use_shards(monkeypatch, n_shards, n_rows)
        models += dict(
            fit_together(dataset, [FitSpec(replace(ONE_ROUND_PARAMS, max_depth=6))])
        ).values()
    assert models[0].nodes.equals(models[1].nodes)


def test_leaf_refresh_matches_for_shuffled_and_collected_sums(spark, monkeypatch):
    df = random_table(spark, 900, 2, 3)
    model = fit_model(
        df, ["x0", "x1"], "label", replace(ONE_ROUND_PARAMS, n_estimators=2)
    )
    expected = refresh_leaves(model, df, "label").model.scorer.leaf_values
    use_shards(monkeypatch, 6, 900)
    assert refresh_leaves(model, df, "label").model.scorer.leaf_values == pytest.approx(
        expected
    )


def test_cross_validation_over_param_grid_collects_no_histograms(spark, monkeypatch):
    dataset = training_data(
        random_table(spark, 2000, 8, 5), [col("x0") % 3 != fold for fold in range(3)]
    )
    fit_specs = [
        FitSpec(BoostingParams(n_estimators=2, max_depth=depth), fold)
        for depth in (2, 3)
        for fold in range(3)
    ]
    assert_collected_bytes_independent_of_bins(dataset, fit_specs, monkeypatch)


def test_fits_with_different_depths_start_each_round_in_same_pass(spark, monkeypatch):
    passes, summarise = [], BlockTable.summarise
    monkeypatch.setattr(
        BlockTable,
        "summarise",
        lambda table, summaries: passes.append(list(summaries))
        or summarise(table, summaries),
    )
    # The third level's 12 nodes fit in one pass only by reusing the histogram cell budget freed by the shallow fit.
    monkeypatch.setattr(boosting, "CELLS_PER_PASS", 12 * 2 * 256)
    fit_specs = [
        FitSpec(BoostingParams(n_estimators=2, max_depth=depth)) for depth in (1, 3)
    ]
    dict(fit_together(training_data(random_table(spark, 900, 2, 3)), fit_specs))
    assert passes == [[0, 1], [1], [1]] * 2


def test_fit_with_default_depth_collects_no_histograms(spark, monkeypatch):
    dataset = training_data(random_table(spark, 2000, n_features=8, n_classes=5))
    assert_collected_bytes_independent_of_bins(
        dataset, [FitSpec(BoostingParams(n_estimators=1))], monkeypatch
    )
