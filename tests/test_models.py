import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from larder.models import routing
from larder.models.inspection import rank_features
from larder.models.permutation import permutation_importance
from larder.models.scoring import Predictor, PredictorSet
from larder.models.store import (
    MANIFEST_FILE,
    ModelCatalog,
    ModelRegistry,
    load_model,
    save_model,
)
from larder.schema import NUTRIENTS, MissingColumnsError
from larder.sources.tables import create_local_df
from tests.builders import INF, NAN, ReferenceScorer, at, physical_plan, random_model
from tests.compare import assert_same_rows

FEATURE_NAMES = ("x", "y", "z")


def edge_case_rows(n_rows: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    candidates = [NAN, INF, -INF, *map(float, range(0, 50, 3)), math.nextafter(9.0, 0)]
    return [tuple(rng.choice(candidates) for _ in FEATURE_NAMES) for _ in range(n_rows)]


@settings(max_examples=40, deadline=None)
@given(
    seed=st.integers(0, 10_000), depth=st.integers(0, 9), n_classes=st.integers(2, 4)
)
def test_vectorised_scores_match_reference_tree_traversal(seed, depth, n_classes):
    model = random_model(seed, FEATURE_NAMES, n_classes, depth=depth)
    rows = edge_case_rows(20, seed)
    reference_scorer = ReferenceScorer(model)
    expected = [reference_scorer.scores(dict(zip(FEATURE_NAMES, row))) for row in rows]
    assert model.scorer.scores(np.array(rows).T).tolist() == expected
    staged_scores = np.concatenate(
        [scores for _, scores in model.scorer.staged_scores(np.array(rows).T)]
    )
    assert staged_scores[:, :, -1].tolist() == expected


def test_models_too_large_for_masks_fall_back_to_tree_traversal(monkeypatch):
    features = np.array(edge_case_rows(50)).T
    expected = random_model(1, FEATURE_NAMES).scorer.scores(features)
    monkeypatch.setattr(routing, "MAX_MASK_CELLS", 0)
    monkeypatch.setattr(routing, "PAIRS_PER_SLICE", 100)
    assert (random_model(1, FEATURE_NAMES).scorer.scores(features) == expected).all()


def test_predictor_matches_features_by_name_and_derives_ratio(spark):
    model = random_model(seed=2)
    df = spark.range(50).select(
        "id", *(col("id").alias(name) for name in reversed(NUTRIENTS))
    )
    scored_df = Predictor(spark, model).transform(df)
    assert_same_rows(
        scored_df.select("id", "prediction"),
        [(n, ReferenceScorer(model).prediction_for(n)) for n in range(50)],
    )
    assert "Exchange" not in physical_plan(scored_df)
    with pytest.raises(MissingColumnsError, match="fat_100g"):
        Predictor(spark, model).transform(df.drop("fat_100g"))


def test_tied_scores_predict_the_lowest_class(spark):
    model = random_model(0, FEATURE_NAMES, depth=0)
    tied_nodes = model.nodes.drop_columns("leaf_value").append_column(
        "leaf_value", pa.repeat(400.0, 15)
    )
    model = replace(model, nodes=tied_nodes)
    df = create_local_df(
        spark, [(None, 1.0, 2.0, 3)], "x double, y double, z double, label int"
    )
    assert df.select(Predictor(spark, model).likelihoods(df)).first()[0] == (
        0,
        [0.2] * 5,
    )
    assert_same_rows(
        PredictorSet(spark, {7: model}).quality(df, "label"),
        [(7, 1, 0, 0.0, math.log(5))],
    )


def test_each_row_is_scored_by_the_model_active_at_its_timestamp(spark):
    models = {
        5: random_model(5, FEATURE_NAMES),
        3: random_model(3, ("z", "x")),
        4: random_model(4, FEATURE_NAMES),
    }
    versions = create_local_df(
        spark,
        [(5, at(10)), (3, at(20)), (4, at(10))],
        "model_id bigint, deployed_at timestamp_ntz",
    )
    rows = [(at(minute), *row) for minute, row in enumerate(edge_case_rows(30))]
    df = create_local_df(
        spark, rows, "moment timestamp_ntz, x double, y double, z double"
    )
    active_model_id = ModelCatalog(versions, versions).live_at(col("moment"))
    scorers = {key: ReferenceScorer(model) for key, model in models.items()}
    model_ids = [None] * 10 + [5] * 10 + [3] * 10
    assert_same_rows(
        df.select(
            "moment",
            active_model_id,
            PredictorSet(spark, models).prediction(df, active_model_id),
        ),
        [
            (
                row[0],
                key,
                key and scorers[key].prediction(dict(zip(FEATURE_NAMES, row[1:]))),
            )
            for key, row in zip(model_ids, rows)
        ],
    )


def test_save_model_overwrites_existing_model(spark, tmp_path):
    path = str(tmp_path / "model")
    for model in (
        random_model(1, n_rounds=5),
        random_model(2, ("z", "x"), n_classes=3),
    ):
        save_model(spark, model, path)
        loaded = load_model(spark, path)
        assert (loaded.feature_names, loaded.classes) == (
            model.feature_names,
            model.classes,
        )
        assert loaded.params == model.params
        assert loaded.nodes.equals(model.nodes)


def test_partially_written_model_cannot_be_loaded_or_promoted(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.serving_version() is None
    registry.promote(registry.publish(random_model(1, FEATURE_NAMES)))
    spark.createDataFrame(random_model(2).nodes).write.parquet(registry.path(2))
    assert not list(tmp_path.glob(f"versions/*2/{MANIFEST_FILE}"))
    for action in (registry.promote, registry.load):
        with pytest.raises(FileNotFoundError):
            action(2)
    assert registry.publish(random_model(3)) == 3
    assert registry.load().feature_names == FEATURE_NAMES


def test_importance_is_mean_gain_and_is_not_rescaled_after_top_n(spark):
    nodes = [("y", 1, 1.0), ("y", 1, 3.0), ("x", 1, 2.0), ("w", 1, 4.0), ("", -1, 0.0)]
    nodes_df = create_local_df(spark, nodes, "feature string, left_no int, gain double")
    features = ["z", "y", "x", "w"]
    expected = [("w", 0.5, 1), ("x", 0.25, 2), ("y", 0.25, 3), ("z", 0.0, 4)]
    assert_same_rows(rank_features(nodes_df, features, top_n=0), expected)
    assert_same_rows(rank_features(nodes_df, features, top_n=2), expected[:2])
    with pytest.raises(ValueError):
        rank_features(nodes_df, features, top_n=-1)


def test_shuffled_accuracy_approximates_mean_over_all_permutations(spark):
    model = replace(random_model(4, ("x", "y")), feature_names=FEATURE_NAMES)
    values = np.array(edge_case_rows(1500)).T
    labels = model.scorer.predictions(values)
    df = create_local_df(
        spark,
        zip(*values.tolist(), labels.tolist()),
        "x double, y double, z double, label int",
    )
    importances = {
        row.feature: row
        for row in permutation_importance(
            Predictor(spark, model), df, "label"
        ).collect()
    }
    assert importances["z"][1:] == (1.0, 1.0, 0.0)
    accuracies = [
        np.mean(model.scorer.predictions([np.full(1500, x), *values[1:]]) == labels)
        for x in values[0]
    ]
    assert importances["x"].shuffled_accuracy == pytest.approx(
        np.mean(accuracies), abs=2 / math.sqrt(1500)
    )
