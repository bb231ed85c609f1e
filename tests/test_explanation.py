import random
from dataclasses import replace
from itertools import permutations
from statistics import fmean

import numpy as np
import pytest

from larder.models.explanation import explain_predictions
from larder.models.scoring import align_features
from larder.plans import scoring
from larder.plans.inputs import load_model_catalog, read_raw_foods
from larder.sources.tables import create_local_df
from tests.builders import INF, NAN, ReferenceScorer, physical_plan, random_model
from tests.compare import assert_same_rows

FEATURE_NAMES = ("a", "b", "c", "d", "e")


def conditional_expectation(
    nodes: dict, key: tuple, row: dict, known_features: set
) -> float:
    """Return the expected leaf value of a subtree, conditioned on the row's values for `known_features`."""
    node = nodes[key]
    if node["left_no"] < 0:
        return node["leaf_value"]
    children = [(*key[:2], node["left_no"]), (*key[:2], node["right_no"])]
    value = row[node["feature"]]
    if node["feature"] in known_features:
        goes_left = (
            node["missing_left"]
            if value is None or value != value
            else value < node["threshold"]
        )
        return conditional_expectation(
            nodes, children[not goes_left], row, known_features
        )
    covers = [nodes[child]["cover"] for child in children]
    return fmean(
        [
            conditional_expectation(nodes, child, row, known_features)
            for child in children
        ],
        covers if min(covers) > 0 else None,
    )


def test_contributions_match_brute_force_shapley_values(spark):
    rng, model = random.Random(0), random_model(
        5, FEATURE_NAMES[:4], n_classes=3, depth=6
    )
    covers = [rng.choice([0.0, 0.5, 3.0, 80.0]) for _ in range(model.nodes.num_rows)]
    nodes_with_cover = model.nodes.drop_columns("cover").append_column(
        "cover", [covers]
    )
    model = replace(model, feature_names=FEATURE_NAMES, nodes=nodes_with_cover)
    nodes = {
        (node["boost_round"], node["class_code"], node["node_no"]): node
        for node in model.nodes.to_pylist()
    }
    rows = [
        (n, *rng.choices([None, NAN, INF, *map(float, range(0, 50, 4))], k=5))
        for n in range(12)
    ]

    expected = []
    for row_id, *values in rows:
        row, contributions = dict(zip(FEATURE_NAMES, values)), {
            name: [] for name in FEATURE_NAMES
        }
        class_code = ReferenceScorer(model).prediction(row)
        for order in permutations(FEATURE_NAMES):
            scores = [
                sum(
                    conditional_expectation(
                        nodes, (r, class_code, 0), row, set(order[:n])
                    )
                    for r in range(3)
                )
                for n in range(6)
            ]
            for name, contribution in zip(order, np.diff(scores)):
                contributions[name].append(contribution)
        expected += [
            (row_id, class_code, name, fmean(contributions[name]), scores[0])
            for name in FEATURE_NAMES
        ]

    df = create_local_df(
        spark, rows, "n int, " + ", ".join(f"{name} double" for name in FEATURE_NAMES)
    )
    explanations_df = explain_predictions(df, model, keep=["n"])
    assert "Exchange" not in physical_plan(explanations_df)
    assert_same_rows(explanations_df, expected)


def test_base_score_and_contributions_sum_to_predicted_score(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    model = load_model_catalog(spark, data_dir).current()
    foods_pdf = (
        align_features(
            read_raw_foods(spark, data_dir), model.feature_names, ["product_id"]
        )
        .toArrow()
        .to_pandas()
    )
    foods_pdf["score"] = model.scorer.scores(
        foods_pdf[list(model.feature_names)].values.T
    ).max(axis=1)
    explanations_pdf = (
        scoring.explain_predictions(spark, data_dir).toArrow().to_pandas()
    )
    explanations_pdf["score"] = (
        explanations_pdf.contribution
        + explanations_pdf.base_score / len(model.feature_names)
    )
    totals = [
        pdf.groupby("product_id").score.sum().values
        for pdf in (explanations_pdf, foods_pdf)
    ]
    assert len(explanations_pdf) == len(foods_pdf) * len(
        model.feature_names
    ) and totals[0] == pytest.approx(totals[1])
