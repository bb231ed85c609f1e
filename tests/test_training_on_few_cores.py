"""Test that histograms stay on the executors even when a low core count leaves a large table with few shards."""

import pytest
from pyspark.sql import DataFrame
from larder.jobs.end_to_end import TrainingPipeline
from larder.jobs.merging import merge_labelled_files
from larder.operators.cleaning import preprocess
from larder.schema import FEATURES, LABEL, NUTRIENTS
from larder.training import blocks, data
from larder.training.boosting import FitSpec, fit_together
from larder.training.params import BoostingParams
from tests.traffic import measured_traffic

N_FOODS = 70_000
ONE_ROUND_PARAMS = BoostingParams(n_estimators=1, max_depth=2)


@pytest.fixture
def many_foods(spark, monkeypatch) -> DataFrame:
    """Generate synthetic foods whose grade is derived from the last nutrient. Training splits them into two shards."""
    monkeypatch.setattr(data, "MIN_SHARD_ROWS", 10**9)
    nutrient_exprs = (
        f"double(pmod(xxhash64(id, '{name}'), 250)) AS {name}" for name in NUTRIENTS
    )
    id_exprs = (
        "id AS product_id",
        "2020 AS data_year",
        "'fr' AS country",
        "id % 2 AS file_id",
    )
    foods_df = spark.range(N_FOODS, numPartitions=2).selectExpr(
        *id_exprs, *nutrient_exprs
    )
    return foods_df.selectExpr(
        "*", f"substr('abcde', 1 + int({NUTRIENTS[-1]} / 50), 1) AS {LABEL}"
    )


@pytest.fixture
def no_collected_histograms(monkeypatch) -> None:
    monkeypatch.setattr(
        blocks,
        "_expanded",
        lambda payload: pytest.fail("a histogram reached the application"),
    )


def test_training_pipeline_on_large_dataset_collects_no_histograms(
    spark, tmp_path, many_foods, no_collected_histograms
):
    job = TrainingPipeline(
        str(tmp_path / "raw"), str(tmp_path / "stages"), params=ONE_ROUND_PARAMS
    )
    many_foods.write.parquet(job.raw_path)
    job.run(spark)
    assert job.summary(spark).filter("item = 'test'").first().score > 0.95


def test_two_shards_produce_same_model_and_collect_no_more_bytes_than_six(
    spark, monkeypatch, many_foods
):
    dataset = data.TrainingData(preprocess(many_foods), FEATURES, LABEL)
    models = {}
    collected_bytes = {}
    dataset.binning()
    for n_shards in (2, 6):
        monkeypatch.setattr(data, "MAX_SHARD_ROWS", dataset.n_rows[0] // n_shards + 1)
        with measured_traffic(spark) as stats:
            models[n_shards] = dict(fit_together(dataset, [FitSpec(ONE_ROUND_PARAMS)]))[
                0
            ]
        collected_bytes[n_shards] = stats.collected
    assert models[2].nodes.equals(models[6].nodes)
    assert collected_bytes[2] <= collected_bytes[6]
