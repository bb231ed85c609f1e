"""Check invariants of queries that have no SQL equivalent, and the held-out accuracy of trained models."""

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from larder.plans import cleaning, loading, monitoring, scoring, streams, training
from larder.plans.statements import build_statement
from larder.schema import GRADES, LABEL, NUTRIENTS
from tests.compare import assert_same_rows, open_tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return lambda query: query(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def sql(data_dir):
    connection = open_tables(data_dir)
    return lambda statement: connection.sql(statement).df()


@pytest.fixture(scope="module")
def preprocessed(sql) -> pd.DataFrame:
    return sql(build_statement("preprocess"))


def assert_proportional(
    sample: pd.Series, population: pd.Series, fraction: float
) -> None:
    counts = Counter(sample)
    for value, total in Counter(population).items():
        assert (
            abs(counts[value] - fraction * total) <= 5 * math.sqrt(fraction * total) + 2
        )


def rank_bounds(
    values: pd.Series, probability: float, rank_error: float
) -> tuple[float, float]:
    sorted_values = np.sort(values)
    count = len(values)
    low = math.floor((probability - rank_error) * count - 1)
    high = math.ceil((probability + rank_error) * count)
    return sorted_values[max(low, 0)], sorted_values[min(high, count - 1)]


def assert_near_rank(
    estimate: float, values: pd.Series, probability: float, rank_error: float
) -> None:
    low, high = rank_bounds(values, probability, rank_error)
    assert low <= estimate <= high


def held_out_accuracy(df: pd.DataFrame, label_col: str) -> float:
    test_df = df[df.subset == "test"]
    assert len(test_df) == math.ceil(len(df) / 5)
    return (test_df[label_col] == test_df.prediction).mean()


@pytest.mark.parametrize("query", [loading.build_dataset, loading.sample_exact])
def test_samples_contain_about_a_quarter_of_each_file(run, sql, query):
    sample = run(query)
    raw = sql("SELECT product_id, file_id FROM raw_foods")
    assert len(sample) == round(len(raw) / 4) and Counter(sample.product_id) <= Counter(
        raw.product_id
    )
    assert_proportional(sample.file_id, raw.file_id, 0.25)


def test_shuffle_rows(run, sql):
    shuffled = run(loading.shuffle_rows)
    raw = sql("SELECT product_id FROM raw_foods")
    assert sorted(shuffled.row_position) == list(range(1, len(raw) + 1))
    assert Counter(shuffled.product_id) == Counter(raw.product_id)
    assert abs(shuffled.row_position.corr(shuffled.file_id.rank())) < 5 / math.sqrt(
        len(raw)
    )


def test_batch_records_match_merged_table(run, sql):
    records = [
        record.values()
        for body in run(cleaning.batch_records).body
        for record in json.loads(body)
    ]
    merged = sql(build_statement("merge_partitions"))
    assert_same_rows(
        records, merged.astype(object).where(np.isfinite(merged), None).values
    )


def test_approximate_quartiles(run, sql):
    raw = sql(build_statement("select_columns"))
    for row in run(cleaning.iqr_bounds_approx).itertuples():
        values = raw[row.feature].dropna()
        assert row.n_values == len(values)
        assert_near_rank(row.q1, values, 0.25, 0.001)
        assert_near_rank(row.q3, values, 0.75, 0.001)


def test_approximate_iqr_bounds_are_within_error_tolerance(run, sql):
    complete_df = sql(
        f"SELECT product_id, {', '.join(NUTRIENTS)}, {LABEL} FROM raw_foods"
    ).dropna()
    required_mask = allowed_mask = complete_df[LABEL].str.lower().isin(GRADES)
    for name in NUTRIENTS:
        (low_q1, high_q1), (low_q3, high_q3) = (
            rank_bounds(complete_df[name], p, 0.001) for p in (0.25, 0.75)
        )
        tightest_bounds = 2.5 * high_q1 - 1.5 * low_q3, 2.5 * low_q3 - 1.5 * high_q1
        required_mask = required_mask & complete_df[name].between(
            *tightest_bounds, "neither"
        )
        allowed_mask = allowed_mask & complete_df[name].between(
            2.5 * low_q1 - 1.5 * high_q3, 2.5 * high_q3 - 1.5 * low_q1
        )

    def to_multiset(df: pd.DataFrame) -> Counter:
        return Counter(
            df[["product_id", *NUTRIENTS]].itertuples(index=False, name=None)
        )

    assert (
        to_multiset(complete_df[required_mask])
        <= to_multiset(run(cleaning.preprocess_approx))
        <= to_multiset(complete_df[allowed_mask])
    )


def test_approximate_latency_percentiles(run, sql):
    access_log = sql(
        "SELECT DISTINCT * FROM access_log WHERE isfinite(latency_ms) AND latency_ms >= 0"
    )
    day = access_log.received_at.dt.floor("D")
    period_starts = {
        "hour": access_log.received_at.dt.floor("h"),
        "day": day,
        "all": day.clip(upper=day.min()),
    }
    percentiles = run(monitoring.latency_percentiles_approx)
    assert len(percentiles) == sum(start.nunique() for start in period_starts.values())
    for row in percentiles.itertuples():
        latencies = access_log.latency_ms[period_starts[row.grain] == row.period_start]
        assert row.n_requests == len(latencies)
        for probability, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert_near_rank(estimate, latencies, probability, 0.005)


def test_aligned_features_include_the_derived_ratio(run, sql):
    aligned = run(scoring.align_features)
    columns = ["product_id", "fat_carb_ratio"]
    latest_features = sql(
        "SELECT feature_names FROM model_versions ORDER BY deployed_at DESC, model_id DESC"
    ).feature_names[0]
    assert list(aligned.columns[1:]) == list(latest_features)
    assert_same_rows(
        aligned[columns].values, sql(build_statement("ratio_feature"))[columns].values
    )


def test_binary_classifier(run):
    df = run(training.train_binary)
    assert df.probability.between(0, 1, inclusive="neither").all()
    assert 0.86 < held_out_accuracy(df, "healthy") < 0.98


def test_model_trained_with_missing_values(run):
    df = run(training.train_with_missing)
    assert (
        df.n_missing.max() == len(NUTRIENTS)
        and 0.68 < held_out_accuracy(df, "grade") < 0.9
    )


def test_wide_model(run):
    df = run(training.train_wide)
    assert (df.label == df.prediction).mean() > 0.7 and df.confidence.between(
        0.1, 1
    ).all()


def test_resumed_training_losses_match_uninterrupted_run(run):
    losses = run(training.train_resume).pivot(
        index="boost_round", columns="run_name", values="log_loss"
    )
    assert losses.resumed.values == pytest.approx(losses.straight.values)
    assert losses.straight[0] < math.log(5) and losses.straight[19] < 0.7


def test_resumed_hyperparameter_search(run):
    trials = run(training.search_resume)
    assert (
        trials.attempt.tolist() == [1] * 6 + [2] * 6
        and 0.66 < trials.cv_accuracy.max() < 0.92
    )


def test_backtest_trains_on_earlier_years_only(run):
    yearly_df = run(training.backtest_by_year)
    assert (yearly_df.n_train + yearly_df.n_test).tolist()[
        :-1
    ] == yearly_df.n_train.tolist()[1:]
    assert (
        yearly_df.query("n_train >= 1000 and n_test >= 400")
        .accuracy.between(0.62, 0.92)
        .all()
    )


def test_model_trained_on_merged_data_scores_new_batch(run, sql):
    df = run(training.merge_train_predict)
    id_cols = ["product_id", "data_year", "country"]
    merged_df = df[df.subset != "new"]
    new_df = df[df.subset == "new"]
    assert_same_rows(
        merged_df[[*id_cols, "grade"]].values,
        sql(build_statement("merge_labelled"))[[*id_cols, LABEL]].values,
    )
    assert_same_rows(new_df[id_cols].values, sql("FROM resent_foods")[id_cols].values)
    assert (
        df.prediction.isin(range(5)).all()
        and 0.75 < held_out_accuracy(merged_df, "grade") < 0.92
    )


def test_retraining_stream_scores_each_record_exactly_once(run, sql):
    scored_df = run(streams.retrain_on_drift_stream)
    key_cols = ["request_id", "record_no"]
    assert_same_rows(
        scored_df[key_cols].values,
        sql(build_statement("parse_records"))[key_cols].values,
    )
    first_version_df = scored_df[scored_df.model_version == 1]
    assert (
        first_version_df.received_at.min() == scored_df.received_at.min()
        and scored_df.prediction.isin(range(5)).all()
    )


def test_training_loss_decreases_monotonically(run):
    losses = run(training.train_classifier).sort_values("boost_round").log_loss
    assert len(losses) == 100 and losses.is_monotonic_decreasing


def test_challenger_is_promoted_only_if_more_accurate(run):
    current, challenger = run(training.retrain_and_promote).itertuples()
    assert 0.75 < challenger.accuracy < 0.92
    assert (
        challenger.is_serving
        == (challenger.n_correct > current.n_correct)
        != current.is_serving
    )


@pytest.mark.slow
def test_best_of_32_trials_is_refitted_and_evaluated(run):
    trials = run(training.tune_and_evaluate)
    (best,) = trials[trials.is_best].itertuples()
    assert len(trials) == 32 and best.Index == trials.cv_accuracy.idxmax()
    assert trials.test_accuracy.count() == 1 and 0.75 < best.test_accuracy < 0.92
