from collections import Counter

import numpy as np
import pytest

from larder.operators import sampling
from larder.operators.sampling import (
    RANDOM_KEY,
    sample_exact,
    shuffle_rows,
    stratified_folds,
    train_test_split,
    with_random_key,
)
from larder.sources.tables import create_local_df
from larder.workspace import materialize
from tests.builders import NAN
from tests.compare import assert_same_rows, measure_shuffle_bytes, sorted_rows

# A third of the rows are duplicates of a single row.
ROWS = [(i, i % 4) for i in range(602)] + [(None, 0)] * 301


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 64)
    return create_local_df(spark, ROWS, "id int, label int")


@pytest.fixture
def reordered(spark):
    return create_local_df(spark, ROWS[::-1], "id int, label int").repartition(3)


def test_random_key_is_unique_per_row_including_duplicates(spark, table):
    assert with_random_key(table).select(RANDOM_KEY).distinct().count() == len(ROWS)
    similar_rows = [
        (None, 1.0, []),
        (1.0, None, []),
        (1.0, None, [None]),
        (1.0, None, None),
        (NAN, NAN, None),
    ] * 2
    keyed_rows = with_random_key(
        create_local_df(spark, similar_rows, "a double, b double, items array<string>")
    ).collect()
    assert_same_rows([row[:-1] for row in keyed_rows], similar_rows)
    assert len({row[RANDOM_KEY] for row in keyed_rows}) == len(similar_rows)


@pytest.mark.parametrize(
    "n_rows, fraction, size",
    [(10, 0.5, 5), (5, 0.5, 2), (7, 0.5, 4), (9, 1.0, 9), (0, 0.5, 0)],
)
def test_sample_size_rounds_half_to_even(spark, n_rows, fraction, size):
    sample = sorted_rows(sample_exact(spark.range(n_rows), fraction))
    assert len(sample) == len(set(sample)) == size


@pytest.mark.parametrize("fraction", [-0.1, 1.1, NAN])
def test_invalid_fractions_are_rejected(table, fraction):
    with pytest.raises(ValueError):
        sample_exact(table, fraction)


def test_sample_depends_only_on_rows_and_seed(table, reordered):
    sample = sorted_rows(sample_exact(table, 0.25))
    assert (
        sample
        == sorted_rows(sample_exact(reordered, 0.25))
        != sorted_rows(sample_exact(table, 0.25, seed=0))
    )
    assert Counter(sample) <= Counter(ROWS)
    assert 50 < sample.count((None, 0)) < 100


def test_negative_zero_is_preserved(spark):
    zeros_df = create_local_df(spark, [(0.0,), (-0.0,)] * 10, "x double")
    assert Counter(str(row.x) for row in with_random_key(zeros_df).collect()) == {
        "0.0": 10,
        "-0.0": 10,
    }
    assert sorted(
        Counter(str(row.x) for row in sample_exact(zeros_df, 0.95).collect()).values()
    ) == [9, 10]


def test_small_sample_avoids_full_shuffle(spark):
    text_expr = "concat_ws('', transform(sequence(0, 15), n -> sha2(string(id * 16 + n), 256))) AS text"
    df = materialize(spark.range(20_000).selectExpr("id", text_expr), "wide-rows")
    full_shuffle_bytes = measure_shuffle_bytes(spark, lambda: df.repartition("id"))
    assert (
        measure_shuffle_bytes(spark, lambda: sample_exact(df, 0.01))
        < 0.05 * full_shuffle_bytes
    )


def test_split_is_complete_exact_and_deterministic(table, reordered):
    split = sorted_rows(train_test_split(table).drop(RANDOM_KEY))
    assert split == sorted_rows(train_test_split(reordered).drop(RANDOM_KEY))
    assert_same_rows([row[:2] for row in split], ROWS)
    assert Counter(row[2] for row in split) == {"test": 181, "train": 722}


def test_split_test_size_is_not_inflated_by_floating_point_error(spark):
    assert (
        train_test_split(spark.range(100), test_size=0.07)
        .filter("subset = 'test'")
        .count()
        == 7
    )


def test_stratified_folds_are_balanced_within_each_class(spark):
    rows = [*ROWS, (1, 9), (1, None), (2, None)]
    folds_df = stratified_folds(
        create_local_df(spark, rows, "id int, label int"), "label"
    )
    counts = Counter((row.label, row.fold) for row in folds_df.collect())
    for label, total in Counter(label for _, label in rows).items():
        fold_sizes = [counts[label, fold] for fold in range(3)]
        assert sum(fold_sizes) == total and max(fold_sizes) - min(fold_sizes) <= 1


def test_shuffle_rows_numbers_all_rows_in_reproducible_random_order(table, reordered):
    shuffled = sorted_rows(shuffle_rows(table))
    assert (
        shuffled
        == sorted_rows(shuffle_rows(reordered))
        != sorted_rows(shuffle_rows(table, seed=0))
    )
    assert [row[0] for row in shuffled] == list(range(1, len(ROWS) + 1))
    assert_same_rows([row[1:] for row in shuffled], ROWS)
    assert (
        abs(
            np.corrcoef(*zip(*(row[:2] for row in shuffled if row[1] is not None)))[
                0, 1
            ]
        )
        < 0.15
    )
