"""Test data and model builders, plus pure-Python reference implementations of the library's logic.

All foods, requests and log rows here are synthetic test data.
"""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.models.ensemble import NODE_SCHEMA, TreeEnsemble
from larder.schema import FEATURES, GRADES, LABEL, NUTRIENTS
from larder.sources.tables import create_local_df

NAN, INF = math.nan, math.inf
START = datetime(2024, 3, 9, 22)

NUTRIENTS_DDL = ", ".join(f"{name} double" for name in NUTRIENTS)
FOODS_DDL = (
    f"product_id bigint, {NUTRIENTS_DDL}, {LABEL} string, modified_at timestamp_ntz, "
    "data_year int, country string, file_id bigint, delivered_at timestamp_ntz"
)
REQUESTS_DDL = (
    "request_id bigint, received_at timestamp_ntz, endpoint string, body string"
)
LOG_DDL = "request_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz, status_code int, latency_ms double"
SAMPLES_DDL = "task_id bigint, sampled_at timestamp_ntz, cpu_percent double"
RULES_DDL = (
    "rule_id bigint, metric string, direction string, threshold double, min_hours int"
)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def food(
    value: float | None,
    grade: str | None = "a",
    product: int = 1,
    file: int = 1,
    year: int = 2021,
) -> tuple:
    """Build a FOODS_DDL row with every nutrient set to `value`."""
    return product, *[value] * len(NUTRIENTS), grade, START, year, "fr", file, at(file)


def create_foods_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, FOODS_DDL)


def make_learnable_foods(n_rows: int, seed: int = 0) -> list[tuple]:
    """Generate FOODS_DDL rows whose grade is determined by their sugar content."""
    rng, rows = random.Random(seed), []
    for product_id in range(n_rows):
        nutrients = [rng.randrange(1, 50) + 0.0 for _ in NUTRIENTS]
        grade = GRADES[int(nutrients[-1] // 10)]
        rows.append(
            (
                product_id,
                *nutrients,
                grade,
                START,
                2020 + product_id % 3,
                "fr",
                product_id % 3,
                START,
            )
        )
    return rows


def random_model(
    seed: int,
    features: Sequence[str] = FEATURES,
    n_classes: int = 5,
    n_rounds: int = 3,
    depth: int = 4,
) -> TreeEnsemble:
    """Build random unbalanced trees with integer thresholds, so that feature values often equal a threshold."""
    rng, nodes = random.Random(seed), []
    for boost_round in range(n_rounds):
        for class_code in range(n_classes):
            stack, n_nodes = [(0, 0)], 1
            while stack:
                node_no, level = stack.pop()
                if level < depth and rng.random() < 0.85:
                    split = (
                        rng.choice(features),
                        float(rng.randrange(50)),
                        rng.random() < 0.5,
                    )
                    nodes.append(
                        (
                            boost_round,
                            class_code,
                            node_no,
                            *split,
                            n_nodes + 1,
                            n_nodes,
                            0.0,
                            rng.random(),
                            1.0,
                        )
                    )
                    stack += [(n_nodes, level + 1), (n_nodes + 1, level + 1)]
                    n_nodes += 3
                else:
                    leaf_value = rng.randrange(-64, 64) / 64
                    nodes.append(
                        (
                            boost_round,
                            class_code,
                            node_no,
                            "",
                            0.0,
                            False,
                            -1,
                            -1,
                            leaf_value,
                            0.0,
                            1.0,
                        )
                    )
    rng.shuffle(nodes)
    table = pa.Table.from_pylist(
        [dict(zip(NODE_SCHEMA.names, node)) for node in nodes], NODE_SCHEMA
    )
    return TreeEnsemble(features, range(n_classes), table, {"n_estimators": n_rounds})


class ReferenceScorer:
    """Reference implementation that scores one row at a time by traversing each tree."""

    def __init__(self, model: TreeEnsemble):
        self._n_classes = len(model.classes)
        self._nodes = {
            (row["boost_round"], row["class_code"], row["node_no"]): row
            for row in model.nodes.to_pylist()
        }

    def leaves(self, row: Mapping[str, float | None]) -> list[dict]:
        leaf_nodes = []
        for node in (node for node in self._nodes.values() if node["node_no"] == 0):
            while node["left_no"] >= 0:
                value = row[node["feature"]]
                go_left = (
                    node["missing_left"]
                    if value is None or math.isnan(value)
                    else value < node["threshold"]
                )
                node = self._nodes[
                    node["boost_round"],
                    node["class_code"],
                    node["left_no" if go_left else "right_no"],
                ]
            leaf_nodes.append(node)
        return leaf_nodes

    def scores(self, row: Mapping[str, float | None]) -> list[float]:
        scores = [0.0] * self._n_classes
        for leaf in self.leaves(row):
            scores[leaf["class_code"]] += leaf["leaf_value"]
        return scores

    def prediction(self, row: Mapping[str, float | None]) -> int:
        scores = self.scores(row)
        return scores.index(max(scores))

    def prediction_for(self, value: float) -> int:
        """Return the prediction for a food with every nutrient set to `value`."""
        return self.prediction(
            dict.fromkeys(NUTRIENTS, value) | {"fat_carb_ratio": value / (value + 1e-6)}
        )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
