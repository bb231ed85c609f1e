import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from larder.cli import main
from larder.jobs.end_to_end import TrainingPipeline
from larder.jobs.grading import predict_table, validate_requests
from larder.jobs.merging import MergedTable, merge_labelled_files, merge_partitions
from larder.jobs.monitoring import notify_alarms, update_dashboard
from larder.operators.cleaning import preprocess
from larder.schema import FEATURES, LABEL, NUTRIENTS
from larder.sources.raw_files import export_raw_files
from larder.sources.tables import create_local_df
from larder.training import blocks, data
from larder.training.params import BoostingParams
from tests.builders import (
    LOG_DDL,
    NAN,
    REQUESTS_DDL,
    RULES_DDL,
    SAMPLES_DDL,
    at,
    food,
    create_foods_df,
    make_learnable_foods,
)
from tests.compare import assert_same_rows

TINY_PARAMS = BoostingParams(n_estimators=2, max_depth=3, learning_rate=0.5)


@pytest.fixture(scope="module")
def raw_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs") / "raw")
    create_foods_df(
        spark, [*make_learnable_foods(400), food(NAN), food(900.0), food(5.0, "?")]
    ).write.parquet(path)
    return path


def test_merge_partitions_cleans_each_file_in_a_directory_separately(spark, tmp_path):
    rows = [food(value, file=1) for value in (1.0, 2.0, 3.0, 4.0, 100.0)] + [
        food(100.0, file=2)
    ] * 5
    export_raw_files(
        create_foods_df(spark, rows), str(tmp_path / "raw"), str(tmp_path / "staging")
    )
    result = merge_partitions(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert result.counts == {"files": 2, "merged": 9} and result.table.columns == list(
        FEATURES
    )


def test_upsert_replaces_only_resent_files(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path))
    table.upsert(
        create_foods_df(
            spark,
            [
                food(1.0, file=1),
                food(2.0, file=2),
                food(3.0, file=3),
                food(4.0, file=1, year=2022),
            ],
        )
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("data_year=2022/**/*.parquet")
    }
    for _ in range(2):
        table.upsert(
            create_foods_df(
                spark, [food(10.0, file=1), food(None, file=2), food(5.0, file=5)]
            )
        )
        assert_same_rows(
            table.read().select("file_id", "fat_100g"),
            [(1, 10.0), (3, 3.0), (1, 4.0), (5, 5.0)],
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path)).select(table.read().columns), table.read()
        )
    assert original_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )


def test_rejected_requests_are_quarantined_with_their_bodies(spark, tmp_path):
    valid_body = json.dumps(dict.fromkeys(NUTRIENTS, 1))
    requests = create_local_df(
        spark,
        [(1, at(0), "/predict", valid_body), *[(2, at(0), "/predict", "{")] * 2],
        REQUESTS_DDL,
    )
    assert (
        validate_requests(
            requests, str(tmp_path / "all"), str(tmp_path / "refused")
        ).count()
        == 2
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "refused")),
        [(2, "/predict", "malformed", "{")],
    )


def test_training_pipeline_skips_completed_stages_and_reruns_incomplete_ones(
    spark, raw_path, tmp_path
):
    pipeline = TrainingPipeline(raw_path, str(tmp_path), params=TINY_PARAMS)
    assert pipeline.run(spark, stop_after="preprocessed") == ["dataset", "preprocessed"]
    spark.range(3).write.parquet(pipeline.path("model"))
    assert pipeline.run(spark) == ["model", "importance"]
    assert pipeline.run(spark) == []
    expected_counts = {
        "dataset": 403,
        "preprocessed": 400,
        "train": 320,
        "test": 80,
        "importance": 8,
    }
    assert {
        row.item: row.n_rows for row in pipeline.summary(spark).collect()
    } == expected_counts
    assert not replace(pipeline, seed=0).is_finished(spark, "model")
    pipeline.run_stage(spark, "dataset")
    assert not pipeline.is_finished(spark, "preprocessed")


def test_dashboard_rerun_overwrites_only_the_requested_day(spark, tmp_path):
    samples = create_local_df(spark, [], SAMPLES_DDL)
    requests = create_local_df(spark, [], REQUESTS_DDL)

    def update(n_copies: int, days=None):
        log_rows = [
            (i, at(minute), at(minute), 200, 1.0)
            for i, minute in enumerate([0, 240] * n_copies)
        ]
        dashboard_df = update_dashboard(
            create_local_df(spark, log_rows, LOG_DDL),
            samples,
            requests,
            str(tmp_path),
            days,
        )
        return dashboard_df.filter("metric = 'request_count'").drop("metric")

    assert_same_rows(update(1), [(at(0), 1.0), (at(240), 1.0)])
    assert_same_rows(update(3, [date(2024, 3, 10)]), [(at(0), 1.0), (at(240), 3.0)])


def test_alarm_episode_is_notified_once_even_if_extended(spark, tmp_path):
    rules = create_local_df(
        spark, [(1, "load", "above", 5.0, 2), (2, "gone", "below", 5.0, 1)], RULES_DDL
    )

    def notify(values: dict[int, float]):
        rows = [(at(60 * hour), "load", value) for hour, value in values.items()]
        metrics_df = create_local_df(
            spark,
            rows,
            "window_start timestamp_ntz, metric string, metric_value double",
        )
        return notify_alarms(metrics_df, rules, str(tmp_path / "sent"))

    values = {1: 6.0, 2: 9.0, 3: 5.0, 4: 6.0, 6: 6.0}
    assert_same_rows(notify(values), [(1, at(60), at(180), at(180), 2, 9.0)])
    assert notify(values | {0: 7.0, 7: 7.0}).count() == 2
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sent")).select("started_at"),
        [(at(60),), (at(360),)],
    )


def test_cli_runs_jobs_with_custom_column_names(spark, raw_path, tmp_path):
    raw_dir, table_dir, model_dir, report_dir, output_dir = (
        str(tmp_path / name) for name in ("raw", "table", "model", "report", "graded")
    )
    energy_col = col(NUTRIENTS[0]).try_cast("int").alias("energy-kcal_100g")
    spark.read.parquet(raw_path).select(
        energy_col, *NUTRIENTS[1:], LABEL
    ).write.parquet(raw_dir)
    main(
        [
            "preprocess",
            raw_dir,
            table_dir,
            "--nutrients",
            "energy-kcal_100g",
            *NUTRIENTS[1:],
        ]
    )
    main(["train", table_dir, model_dir, "--n-estimators", "2", "--max-depth", "3"])
    main(["importance", model_dir, report_dir, "--top-n", "3"])
    main(["predict", raw_dir, output_dir, "--model", model_dir])
    assert spark.read.csv(report_dir, header=True).count() == 3
    assert (
        spark.read.parquet(output_dir).filter("prediction IS NOT NULL").count() == 403
    )

    bodies = [
        json.dumps(dict.fromkeys([name, *NUTRIENTS[1:]], 45))
        for name in ("energy-kcal_100g", NUTRIENTS[0])
    ]
    requests = create_local_df(
        spark,
        [(n, at(0), "/predict", body) for n, body in enumerate(bodies)] * 2,
        REQUESTS_DDL,
    )
    requests.write.parquet(str(tmp_path / "requests"))
    main(
        [
            "answer",
            str(tmp_path / "requests"),
            str(tmp_path / "answers"),
            "--model",
            model_dir,
        ]
    )
    responses_df, rejected_df = (
        spark.read.parquet(str(tmp_path / "answers" / name))
        for name in ("replies", "refused")
    )
    assert_same_rows(
        responses_df.select("status", "response"),
        [("ok", '{"prediction":4}'), ("absent_feature", None)],
    )
    assert_same_rows(rejected_df.select("body"), [(bodies[1],)])
    main(["explain", raw_dir, output_dir, "--model", model_dir])
    assert spark.read.parquet(output_dir).count() == 403 * len(FEATURES)
    with pytest.raises(FileNotFoundError):
        main(
            [
                "answer",
                str(tmp_path / "requests"),
                str(tmp_path / "answers"),
                "--model",
                table_dir,
            ]
        )


@pytest.fixture
def collected_histograms(monkeypatch) -> list:
    """Track histograms collected to the driver, with about 320 training rows split across six shards."""
    collected = []
    original_expanded = blocks._expanded
    monkeypatch.setattr(data, "MAX_SHARD_ROWS", 60)
    monkeypatch.setattr(
        blocks,
        "_expanded",
        lambda payload: collected.append(payload.fit) or original_expanded(payload),
    )
    return collected


def test_training_pipeline_does_not_collect_histograms(
    spark, raw_path, tmp_path, collected_histograms
):
    assert "model" in TrainingPipeline(raw_path, str(tmp_path), params=TINY_PARAMS).run(
        spark
    )
    assert not collected_histograms
