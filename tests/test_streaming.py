"""Test streaming jobs with out-of-order and duplicate input, restarting the job for each input batch."""

import json
import os
import time
from dataclasses import replace

import pytest

from larder.models.scoring import Predictor
from larder.models.store import ModelRegistry
from larder.operators.cleaning import preprocess
from larder.schema import FEATURES, LABEL, NUTRIENTS
from larder.session import session_settings
from larder.sources.filesystem import Location
from larder.sources.raw_files import export_raw_files
from larder.sources.tables import create_local_df
from larder.streaming import tables
from larder.streaming.ingest import MergeStream, PreprocessStream
from larder.streaming.job import count_rows_dropped_by_watermark
from larder.streaming.monitoring import (
    CpuAlarmStream,
    LatencyBySizeStream,
    RequestMetricsStream,
)
from larder.streaming.replay import await_queries
from larder.streaming.retraining import RetrainingStream
from larder.streaming.serving import GradeCatalog, ReplyStream
from larder.streaming.tables import AppendTable, UpsertTable
from larder.training.boosting import fit_model
from larder.training.params import BoostingParams
from tests.builders import (
    FOODS_DDL,
    LOG_DDL,
    NAN,
    REQUESTS_DDL,
    RULES_DDL,
    SAMPLES_DDL,
    ReferenceScorer,
    at,
    food,
    create_foods_df,
    make_learnable_foods,
    random_model,
)
from tests.compare import assert_same_rows

MODEL = random_model(seed=3)


class InputFolder:
    def __init__(self, spark, path, schema):
        path.mkdir()
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def deliver(self, rows):
        create_local_df(self._spark, rows, self._schema).coalesce(1).write.mode(
            "append"
        ).parquet(self._path)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_request(request_id: int, value: float, minute: int = 0) -> tuple:
    return (
        request_id,
        at(minute),
        "/predict",
        json.dumps(dict.fromkeys(NUTRIENTS, value)),
    )


def test_upsert_table_reads_latest_committed_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 2)
    table = UpsertTable(Location(spark, str(tmp_path)), "key int, value int", ["key"])
    assert table.read().count() == 0
    for batch_id, rows in [
        (0, [(1, 0), (2, 0), (3, 0)]),
        (1, [(2, 1)]),
        (1, [(2, 1)]),
        (2, [(3, 2)]),
    ]:
        table.write(create_local_df(spark, rows, "key int, value int"), batch_id)
    # Simulate an interrupted write.
    (tmp_path / "batch=3").mkdir()
    (tmp_path / "batch=3" / "part.parquet").write_text("cut off")
    assert_same_rows(table.read(), [(1, 0), (2, 1), (3, 2)])
    assert_same_rows(table.read(before_batch=1), [(1, 0), (2, 0), (3, 0)])
    assert not any("batch=0" in path for path in table.read().inputFiles())


def test_upsert_table_input_file_count_stays_bounded_over_100_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 10)
    table = UpsertTable(
        Location(spark, str(tmp_path)), "key bigint, value bigint", ["key"]
    )
    file_counts = []
    for batch_id in range(100):
        table.write(
            spark.range(0, 1, 1, 1).selectExpr(
                f"{batch_id % 7}L AS key", f"{batch_id}L AS value"
            ),
            batch_id,
        )
        file_counts.append(len(table.read().inputFiles()))
    assert max(file_counts) == 10 and file_counts[-1] == 1
    assert_same_rows(
        table.read(), [(batch_id % 7, batch_id) for batch_id in range(93, 100)]
    )


def test_upsert_table_is_stored_as_parquet_partitioned_by_batch(spark, tmp_path):
    table = UpsertTable(Location(spark, str(tmp_path)), "value int, key int", ["key"])
    for batch_id, rows in enumerate([[(5, 1), (6, None)], [], [(None, 1)]]):
        table.write(create_local_df(spark, rows, "value int, key int"), batch_id)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [(5, 1, 0), (6, None, 0), (None, 1, 2)]
    )
    assert_same_rows(table.read(), [(None, 1), (6, None)])


def test_append_table_reads_each_committed_batch_once(spark, tmp_path):
    table = AppendTable(Location(spark, str(tmp_path)), "id bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2):
        table.write(spark.range(batch_id), batch_id)
    # Simulate an interrupted write.
    (tmp_path / "batch=3").mkdir()
    (tmp_path / "batch=3" / "part.parquet").write_text("cut off")
    assert_same_rows(table.read(), [(0,), (0,), (1,)])


def test_backfilled_file_is_merged_regardless_of_age(spark, tmp_path, folder):
    job = MergeStream(spark, folder)
    month_ago = time.time() - 30 * 86_400
    for file_id in (1, 2):
        export_raw_files(
            create_foods_df(spark, [food(1.0, file=file_id)]),
            str(tmp_path / "raw"),
            str(tmp_path / f"staging-{file_id}"),
        )
        if file_id == 2:
            os.utime(
                tmp_path / "raw/year=2021/country=fr/2.parquet", (month_ago, month_ago)
            )
        await_queries(job.start(str(tmp_path / "raw")))
    assert_same_rows(job.merged.read().select("file_id"), [(1,), (2,)])


def test_replies_are_written_exactly_once_after_crash_recovery(spark, tmp_path, folder):
    source = InputFolder(spark, tmp_path / "in", REQUESTS_DDL)
    job = ReplyStream(spark, folder)
    predictor = Predictor(spark, MODEL)
    source.deliver(
        [
            make_request(1, 40),
            make_request(1, 40),
            (2, at(0), "/predict", "{"),
            (3, at(0), "/batch_predict", "[]"),
        ]
    )
    await_queries(job.start(source.stream, predictor))
    source.deliver([make_request(4, 2), make_request(1, 40)])
    await_queries(job.start(source.stream, predictor))
    # Delete the commit files to simulate a crash between the batch's write and its commit.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "job/checkpoints/answers/commits" / commit_file).unlink()
    await_queries(job.start(source.stream, predictor))
    first_grade, second_grade = (
        ReferenceScorer(MODEL).prediction_for(value) for value in (40, 2)
    )
    assert_same_rows(
        job.replies().drop("response"),
        [(1, "ok", first_grade), (2, "malformed", None), (4, "ok", second_grade)],
    )
    assert_same_rows(job.refused(), [(2, "/predict", "malformed", "{")])


def test_older_product_version_does_not_overwrite_newer(spark, tmp_path, folder):
    def make_version(product_id, value, modified_at, delivered_at):
        return (
            product_id,
            *[value] * len(NUTRIENTS),
            "a",
            modified_at,
            2021,
            "fr",
            1,
            delivered_at,
        )

    source = InputFolder(spark, tmp_path / "in", FOODS_DDL)
    job = GradeCatalog(spark, folder)
    for rows in (
        [make_version(1, 40.0, at(5), at(10)), make_version(2, 40.0, None, at(10))],
        [
            make_version(1, 2.0, at(4), at(20)),
            make_version(1, 2.0, None, at(20)),
            make_version(2, 2.0, at(-9), at(0)),
        ],
    ):
        source.deliver(rows)
        await_queries(job.start(source.stream, Predictor(spark, MODEL)))
    first_grade, second_grade = (
        ReferenceScorer(MODEL).prediction_for(value) for value in (40, 2)
    )
    assert_same_rows(
        job.catalog.read(),
        [(1, at(5), at(10), first_grade), (2, at(-9), at(0), second_grade)],
    )


def test_outlier_bounds_persist_across_restart(spark, tmp_path, folder):
    source = InputFolder(spark, tmp_path / "in", FOODS_DDL)
    job = PreprocessStream(spark, folder)
    for reference_rows in ([food(1.0), food(3.0)], [food(500.0)]):
        source.deliver([food(2.0), food(500.0), food(NAN)])
        await_queries(job.start(source.stream, create_foods_df(spark, reference_rows)))
    assert_same_rows(job.prepared.read().select("fat_100g"), [(2.0,), (2.0,)])


def test_request_metrics_deduplicates_and_tracks_late_requests_separately(
    spark, tmp_path, folder
):
    source = InputFolder(spark, tmp_path / "in", LOG_DDL)
    job = RequestMetricsStream(spark, folder)
    on_time = (1, at(0), at(10), None, 30.0)
    late = (3, at(4), at(3000), 500, 90.0)
    for rows in (
        [on_time, on_time, (2, at(1), at(1), 200, -1.0)],
        [late, on_time],
        [on_time, late],
    ):
        source.deliver(rows)
        await_queries(job.start(source.stream))
    assert_same_rows(job.windows.read(), [(at(0), 2, 1, 1, 30.0, 30.0)])
    assert_same_rows(job.late.read(), [late])


@pytest.mark.parametrize("disorder, n_counted", [(None, 3), ("1 hour", 2)])
def test_out_of_order_row_is_dropped_only_when_watermark_is_set(
    spark, tmp_path, folder, disorder, n_counted
):
    source = InputFolder(spark, tmp_path / "in", LOG_DDL)
    job = RequestMetricsStream(spark, folder)
    for request_id, minute in enumerate((300, 301, 0)):
        source.deliver([(request_id, at(minute), at(minute), 200, 1.0)])
        await_queries(queries := job.start(source.stream, disorder))
    assert sum(row.n_requests for row in job.windows.read().collect()) == n_counted
    assert count_rows_dropped_by_watermark(queries) == 3 - n_counted


def test_late_cpu_samples_add_and_remove_state_changes(spark, tmp_path, folder):
    source = InputFolder(spark, tmp_path / "in", SAMPLES_DDL)
    job = CpuAlarmStream(spark, folder)
    source.deliver(
        [
            (1, at(0), 40.0),
            (1, at(100), 90.0),
            (1, at(101), NAN),
            (1, at(102), 80.0),
            (2, at(0), 41.0),
        ]
    )
    await_queries(job.start(source.stream))
    assert_same_rows(
        job.changes(), [(1, at(100), "ALARM", 90.0), (2, at(0), "ALARM", 41.0)]
    )
    source.deliver(
        [(1, at(50), 70.0), (1, at(50), 70.0), (2, at(0.5), 3.0), (2, at(0), 41.0)]
    )
    await_queries(job.start(source.stream))
    assert_same_rows(
        job.changes(),
        [
            (1, at(50), "ALARM", 70.0),
            (2, at(0), "ALARM", 41.0),
            (2, at(0.5), "OK", 3.0),
        ],
    )


def test_requests_join_log_rows_regardless_of_arrival_order(spark, tmp_path, folder):
    request_source = InputFolder(spark, tmp_path / "requests", REQUESTS_DDL)
    log_source = InputFolder(spark, tmp_path / "log", LOG_DDL)
    job = LatencyBySizeStream(spark, folder)
    first_log = (1, at(0), at(0), 200, 10.0)
    second_log = (2, at(0), at(0), 503, 30.0)
    unmatched_log = (9, at(0), at(0), 500, 1.0)
    batches = [
        ([make_request(1, 1), make_request(3, 1)], [second_log, unmatched_log]),
        ([make_request(2, 1)], [first_log, second_log]),
    ]
    batches.append(([make_request(1, 1), make_request(3, 1)], [first_log]))
    for request_rows, log_rows in batches:
        request_source.deliver(request_rows)
        log_source.deliver(log_rows)
        await_queries(job.start(request_source.stream, log_source.stream))
    assert_same_rows(job.figures(), [("/predict", 1, 3, 2, 1, 20.0)])


def test_drift_alarm_promotes_new_model_once_without_restart(spark, tmp_path, folder):
    create_foods_df(spark, make_learnable_foods(300)).write.parquet(
        str(tmp_path / "foods")
    )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registry.promote(registry.publish(MODEL))
    rules_df = create_local_df(spark, [(1, "mean_sugars", "above", 30.0, 2)], RULES_DDL)
    params = BoostingParams(n_estimators=2, max_depth=3, learning_rate=0.5)
    job = RetrainingStream(
        spark,
        folder,
        registry,
        str(tmp_path / "foods"),
        rules_df,
        params,
        interval="0 seconds",
    )
    source = InputFolder(spark, tmp_path / "in", REQUESTS_DDL)
    (query,) = job.start(source.stream)
    try:
        for values_by_hour in ({0: 5, 1: 45}, {2: 45, 3: 45}, {4: 45}):
            source.deliver(
                [
                    make_request(hour, value, 60 * hour)
                    for hour, value in values_by_hour.items()
                ]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    graded_rows = sorted(job.graded.read().collect())
    assert [row.model_version for row in graded_rows] == [
        1,
        1,
        1,
        1,
        2,
    ] and graded_rows[-1].prediction == 4
    assert [promotion.get("alarm_at") for promotion in registry.promotions()] == [
        None,
        at(180).isoformat(),
    ]
    assert_same_rows(job.retrainings.read(), [(at(180), at(180), 300, "promoted")])


def test_early_simultaneous_and_late_alarms_are_recorded_exactly_once(
    spark, tmp_path, folder
):
    create_foods_df(spark, make_learnable_foods(1)).write.parquet(
        str(tmp_path / "foods")
    )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    registry.promote(registry.publish(MODEL))
    rules_df = create_local_df(
        spark,
        [(1, "mean_sugars", "above", 30.0, 1), (2, "mean_sugars", "above", 50.0, 1)],
        RULES_DDL,
    )
    job = RetrainingStream(spark, folder, registry, str(tmp_path / "foods"), rules_df)
    source = InputFolder(spark, tmp_path / "in", REQUESTS_DDL)
    # Hours 2 and 5 arrive late: hour 2 raises a new alarm, while hour 5 only extends the alarm for hour 6.
    for values_by_hour in ({0: 45, 1: 5, 6: 60, 7: 5}, {2: 45, 5: 45, 8: 5}):
        source.deliver(
            [
                make_request(hour, value, 60 * hour)
                for hour, value in values_by_hour.items()
            ]
        )
        await_queries(job.start(source.stream))
    # Delete the commit files to simulate a crash between the batch's write and its commit.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "job/checkpoints/graded/commits" / commit_file).unlink()
    await_queries(job.start(source.stream))
    retraining_minutes = [(60, 420), (180, 480), (420, 420), (420, 420)]
    assert_same_rows(
        job.retrainings.read(),
        [
            (at(raised), at(handled), 1, "skipped")
            for raised, handled in retraining_minutes
        ],
    )
    expected_alarms = [
        (1, at(60), at(420)),
        (1, at(180), at(180)),
        (1, at(420), at(420)),
        (2, at(420), at(420)),
    ]
    assert_same_rows(
        job.alarms.read().select("rule_id", "raised_at", "covered_by"), expected_alarms
    )


@pytest.mark.parametrize("n_foods, outcome", [(300, "rejected"), (1, "skipped")])
def test_rejected_or_skipped_retraining_is_recorded_and_keeps_serving_model(
    spark, tmp_path, folder, n_foods, outcome
):
    create_foods_df(spark, make_learnable_foods(n_foods)).write.parquet(
        str(tmp_path / "foods")
    )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    params = BoostingParams(n_estimators=1, max_depth=2)
    serving_model = fit_model(
        preprocess(create_foods_df(spark, make_learnable_foods(300))),
        FEATURES,
        LABEL,
        params,
    )
    registry.promote(registry.publish(serving_model))
    rules_df = create_local_df(spark, [(1, "mean_sugars", "above", 30.0, 1)], RULES_DDL)
    no_split_params = replace(params, min_child_weight=1e6)
    job = RetrainingStream(
        spark, folder, registry, str(tmp_path / "foods"), rules_df, no_split_params
    )
    source = InputFolder(spark, tmp_path / "in", REQUESTS_DDL)
    source.deliver([make_request(0, 45, 0), make_request(1, 45, 60)])
    await_queries(job.start(source.stream))
    assert registry.serving_version() == 1
    assert_same_rows(job.retrainings.read(), [(at(60), at(60), n_foods, outcome)])
