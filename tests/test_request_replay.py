"""Request replay tests. All requests are synthetic, and some are intentionally malformed."""

import json
import random

import pytest
from pyspark.sql.functions import lit

from larder.jobs.grading import replay_requests
from larder.models.store import ModelCatalog
from larder.operators.requests import parse_records
from larder.schema import FEATURES, NUTRIENTS
from larder.sources.tables import create_local_df
from tests.builders import REQUESTS_DDL, ReferenceScorer, at, random_model
from tests.compare import assert_same_rows
from tests.traffic import measured_traffic

MODEL = random_model(seed=5)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def catalog(spark):
    schema = "model_id bigint, deployed_at timestamp_ntz, feature_names array<string>, params struct<seed: int>"
    versions = create_local_df(spark, [(1, at(0), list(FEATURES), {"seed": 5})], schema)
    return ModelCatalog(
        versions, spark.createDataFrame(MODEL.nodes).withColumn("model_id", lit(1))
    )


def body(value: float, **extra_fields) -> str:
    return json.dumps(dict.fromkeys(NUTRIENTS, value) | extra_fields)


def test_deduplication_does_not_shuffle_bodies_of_unique_requests(
    spark, catalog, tmp_path
):
    rng = random.Random(1)
    rows = [
        (n, at(n), "/predict", body(n, note=rng.randbytes(2000).hex()))
        for n in range(500)
    ]
    requests = create_local_df(spark, rows + rows[:5], REQUESTS_DDL)
    with measured_traffic(spark) as metrics:
        scored_df = replay_requests(requests, catalog, str(tmp_path))
    assert_same_rows(scored_df.select("request_id"), [(n,) for n in range(500)])
    assert metrics.shuffled < 0.2 * sum(len(row[-1]) for row in rows)


def test_replay_matches_parse_records_for_edge_case_requests(spark, catalog, tmp_path):
    batch_row = (1, at(1), "/batch_predict", f"[{body(3)}, {body(3)}]")
    null_id_row = (None, at(MINUTES_PER_DAY), "/predict", body(4))
    null_timestamp_row = (2, None, "/predict", body(5))
    rows = [batch_row, null_id_row, null_timestamp_row] * 3 + [
        (None, at(1), "/predict", body(6)),
        (3, at(-1), "/predict", body(7)),
    ]
    rows += [
        (4, at(1), "/predict", body(8)),
        (4, at(1), "/predict", body(9)),
        (4, at(MINUTES_PER_DAY), "/predict", body(9)),
    ]
    rows += [
        (5, at(1), "/predict", None),
        (6, at(1), None, body(1)),
        (7, at(1), "/predict", "{"),
    ]
    requests = create_local_df(spark, rows, REQUESTS_DDL)
    records_df = parse_records(requests)
    scored_df = replay_requests(requests, catalog, str(tmp_path))
    expected = []
    for record in records_df.collect():
        has_active_model = record.received_at is not None and record.received_at >= at(
            0
        )
        expected.append(
            (
                *record,
                *(
                    (1, ReferenceScorer(MODEL).prediction(record.asDict()))
                    if has_active_model
                    else (None, None)
                ),
            )
        )
    assert len(expected) == 9
    assert scored_df.columns == [
        *records_df.columns,
        "model_id",
        "request_day",
        "prediction",
    ]
    assert_same_rows(scored_df.drop("request_day"), expected)


def test_empty_log(spark, catalog, tmp_path):
    assert replay_requests(
        create_local_df(spark, [], REQUESTS_DDL), catalog, str(tmp_path)
    ).isEmpty()
