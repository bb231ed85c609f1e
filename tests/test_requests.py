"""Request validation, parsing and scoring tests. All bodies are synthetic, and many are intentionally malformed."""

import json
import random
import re

import pytest

from larder.models.scoring import Predictor
from larder.operators.requests import (
    score_requests,
    batch_records,
    check_requests,
    parse_records,
)
from larder.schema import FEATURES, NUTRIENTS
from larder.sources.tables import create_local_df
from tests.builders import (
    INF,
    NAN,
    REQUESTS_DDL,
    START,
    ReferenceScorer,
    physical_plan,
    random_model,
)
from tests.compare import assert_same_rows, sorted_rows

ONE, MANY = "/predict", "/batch_predict"


def record(extra: str = "", value: float = 1) -> str:
    """Return a JSON object string with every nutrient set to `value`, followed by the `extra` fields."""
    return (
        json.dumps(dict.fromkeys(NUTRIENTS, value))[:-1]
        + (f", {extra}" if extra else "")
        + "}"
    )


VALID_RECORD = record()
CASES = [
    (ONE, VALID_RECORD, "ok", 1),
    (ONE, f" \n{VALID_RECORD}\t\r\n", "ok", 1),
    (ONE, record('"fat_100g": null'), "ok", 1),
    (ONE, record('"fat_100g": "x", "fat_100g": 2E+1'), "ok", 1),
    (
        ONE,
        record('"note": {"fat_100g": "n/a", "a": 1, "a": 2}, "text": "]} NaN, \\" ,]"'),
        "ok",
        1,
    ),
    (ONE, '{"fat_100g": {"a": 1, "a": 2}, ' + VALID_RECORD[1:], "ok", 1),
    (ONE, '{"fat_100g": {"a": 1, "a": 2}}', "absent_feature", 1),
    (ONE, record(f'"fat_100g": 0.{"3" * 1200}'), "ok", 1),
    (
        ONE,
        record(
            f'"fiber_100g": null, "fat_100g": 0.{"3" * 1200}, "note": "{"x\\\\" * 50_000}"'
        ),
        "ok",
        1,
    ),
    (ONE, record(f'"fat_100g": {"3" * 1200}'), "bad_value", 1),
    (ONE, record('"fat_100g": "1"'), "bad_value", 1),
    (MANY, f"[{VALID_RECORD}, {{}}]", "ok", 2),
    ("/other", f"[{VALID_RECORD}]", "ok", 1),
    (ONE, record('"fat_100g": null, "sugars_100g": 1e999'), "bad_value", 1),
    (MANY, "[]", "absent_feature", 0),
    (ONE, VALID_RECORD.replace("fat_100g", "Fat_100g"), "absent_feature", 1),
    (ONE, '{"fat_100g": "x"}', "absent_feature", 1),
    *(
        (MANY, f"[{VALID_RECORD}, {record(field)}]", "bad_value", 2)
        for field in (
            '"fat_100g": "12.5"',
            '"fat_100g": ""',
            '"fat_100g": "NaN"',
            '"fat_100g": "null"',
            '"fat_100g": true',
            '"fat_100g": [1]',
            '"fat_100g": {"a": 1, "a": 2}',
            '"fat_100g": -1e999',
            '"fat_carb_ratio": false',
        )
    ),
    *(
        (ONE, body, "malformed", None)
        for body in (
            None,
            "",
            "null",
            "7",
            '""',
            VALID_RECORD[:-1],
            f"[{VALID_RECORD}]",
            f"{VALID_RECORD} x",
            f"{VALID_RECORD}{VALID_RECORD}",
            f"{VALID_RECORD},{VALID_RECORD}",
            f'{VALID_RECORD}],[{{"fat_carb_ratio":0}}]]}}',
            VALID_RECORD.replace('"', "'"),
            record('"x": NaN'),
            record('"fat_100g": NaN'),
            record('"fat_100g": -Infinity'),
            record('"fat_100g": [1 2]'),
            record('"fat_100g": "\\q"'),
            record('"fat_100g": "raw\ttab"'),
            record('"fat_100g": 1.'),
            record('"x": 01'),
            record('"x": "raw\ttab"'),
            record('"x": "\\q"'),
            record('"x": [1,]'),
            f"{VALID_RECORD} // comment",
        )
    ),
    *(
        (MANY, body, "malformed", None)
        for body in (
            VALID_RECORD,
            "",
            "null",
            f"[{VALID_RECORD},]",
            f"[{VALID_RECORD}, null]",
            f"[{VALID_RECORD}, 3]",
            f"[[{VALID_RECORD}]]",
            f"[{VALID_RECORD}],[]",
        )
    ),
]


def create_requests_df(spark, requests):
    return create_local_df(
        spark,
        [(i, START, *request) for i, request in enumerate(requests)],
        REQUESTS_DDL,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    validated_df = check_requests(
        create_requests_df(spark, [case[:2] for case in CASES]).repartition(2)
    )
    return {
        row.request_id: (row.status, row.n_records) for row in validated_df.collect()
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_validation_status_and_record_count(verdicts, number):
    assert verdicts[number] == CASES[number][2:], CASES[number][1]


def test_parse_records_preserves_order_and_uses_last_value_of_duplicate_keys(spark):
    extra_fields = [
        '"fat_100g": [{"x": 1}], "fat_100g": 3e0',
        '"fat_carb_ratio": 9',
        '"carbohydrates_100g": -0.000001',
        '"\\u0066at_100g": null',
    ]
    body = f"[{', '.join(map(record, extra_fields))}, {{}}]"
    df = create_requests_df(spark, [(MANY, body), (ONE, "{}")])
    assert_same_rows(
        parse_records(df.union(df)).select("record_no", "fat_100g", "fat_carb_ratio"),
        [
            (0, 3.0, 3 / 1.000001),
            (1, 1.0, 9.0),
            (2, 1.0, None),
            (3, None, None),
            (4, None, None),
        ],
    )


def test_numbers_are_parsed_to_the_nearest_double(spark):
    numbers = [
        "0.1",
        "9007199254740993",
        "1" + "0" * 60,
        "0." + "3" * 50,
        "4.9e-324",
        "1.7976931348623157E308",
    ]
    records = parse_records(
        create_requests_df(
            spark, [(ONE, record(f'"sugars_100g": {number}')) for number in numbers]
        )
    )
    assert sorted_rows(records.select("request_id", "sugars_100g")) == list(
        enumerate(map(float, numbers))
    )


def test_responses_preserve_record_order(spark):
    model = random_model(seed=3)
    values = [40, 2, 25, 2, 11]
    requests = [
        (MANY, f"[{','.join(record(value=value) for value in values)}]"),
        (ONE, record(value=40)),
        (ONE, "{"),
    ]
    scored_df = score_requests(
        create_requests_df(spark, requests), Predictor(spark, model)
    )
    predictions = [
        {"prediction": ReferenceScorer(model).prediction_for(value)} for value in values
    ]
    expected = [
        json.dumps(response, separators=(",", ":"))
        for response in (predictions, predictions[0])
    ]
    assert_same_rows(
        scored_df.select("response", "body"),
        [(expected[0], None), (expected[1], None), (None, "{")],
    )
    assert "Exchange" not in physical_plan(scored_df)


def test_required_request_keys_come_from_model_features(spark):
    model = random_model(seed=4, features=["energy-kcal_100g", "it's.odd"])
    payload = {"energy-kcal_100g": 12, "it's.odd": None, "fiber_100g": "unknown"}
    scored_df = score_requests(
        create_requests_df(spark, [(ONE, json.dumps(payload)), (ONE, VALID_RECORD)]),
        Predictor(spark, model),
    )
    expected_response = f'{{"prediction":{ReferenceScorer(model).prediction(payload)}}}'
    assert_same_rows(
        scored_df.select("status", "response"),
        [("ok", expected_response), ("absent_feature", None)],
    )


def test_bodies_are_parsed_in_the_jvm_without_redundant_from_json_calls(
    spark, data_root
):
    plan = physical_plan(
        parse_records(
            spark.read.parquet(f"{data_root}/sf0.001/predict_requests.parquet")
        )
    )
    assert sorted(
        re.findall(r"from_json\(StructField\(lists.*?(Double|Map)Type", plan)
    ) == ["Double", "Map"]
    assert "Python" not in plan


def test_batch_records_serialises_every_row_without_precision_loss(spark):
    rows = [(i / 7,) * len(FEATURES) for i in range(120)] * 2 + [
        (NAN, INF, None, *[1e-300] * 5)
    ]
    df = create_local_df(spark, rows, ", ".join(f"{name} double" for name in FEATURES))
    batches = sorted_rows(batch_records(df))
    assert batches == sorted_rows(batch_records(df.repartition(5)))
    assert [batch[:2] for batch in batches] == [(0, 100), (1, 100), (2, 41)]
    records = [record for batch in batches for record in json.loads(batch[2])]
    assert all(tuple(record) == FEATURES for record in records)
    expected = [*rows[:-1], (None, None, None, *[1e-300] * 5)]
    assert sorted_rows(record.values() for record in records) == sorted_rows(expected)


def validate_with_json_parser(endpoint: str, body: str) -> tuple[str, int | None]:
    """Return the expected status and record count, using Python's JSON parser as the reference."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return "malformed", None
    records = [document] if endpoint == ONE else document
    if not isinstance(records, list) or not all(
        isinstance(item, dict) for item in records
    ):
        return "malformed", None
    if set(NUTRIENTS) - {key for item in records for key in item}:
        return "absent_feature", len(records)
    values = [
        item[key] for item in records for key in FEATURES if item.get(key) is not None
    ]
    return (
        "ok"
        if all(isinstance(value, float) and abs(value) < INF for value in values)
        else "bad_value"
    ), len(records)


def test_validation_of_fuzzed_bodies_matches_strict_json_parser(spark):
    rng, requests = random.Random(0), []
    fuzz_tokens = [
        *'{}[]",:\\ \n\t-+.eE019',
        "",
        "null",
        "true",
        '""',
        "{}",
        "[]",
        "1e999",
        ",{}",
        "NaN",
        "\x00",
        "é",
    ]
    extra_fields = [
        "",
        '"fat_100g": null',
        '"fat_100g": "a b", "fat_100g": 2',
        '"fat_100g": {"a": [1, "b"]}',
        '"n": ["x"]',
    ]
    for _ in range(20_000):
        endpoint = rng.choice([ONE, MANY])
        body = record(rng.choice(extra_fields), 10)
        body = body if endpoint == ONE else f"[{body}, {{}}]"
        for _ in range(rng.randint(1, 2)):
            offset = rng.choice([0, 1, *range(len(body) - 45, len(body) + 1)])
            body = (
                body[:offset]
                + rng.choice(fuzz_tokens)
                + body[offset + rng.randrange(3) :]
            )
        requests.append((endpoint, body))
    for row in (
        check_requests(create_requests_df(spark, requests).repartition(8))
        .drop("records")
        .collect()
    ):
        assert (row.status, row.n_records) == validate_with_json_parser(
            row.endpoint, row.body
        ), row.body
