import random

import pytest

from larder.operators.cleaning import (
    Preprocessor,
    add_ratio,
    clean_by_file,
    drop_missing,
    encode_labels,
    file_cleaning_report,
    preprocess,
)
from larder.operators.outliers import (
    Fence,
    estimated_fences,
    exact_fences,
    remove_outliers,
)
from larder.schema import LABEL, NUTRIENTS, RATIO, MissingColumnsError
from larder.sources.tables import create_local_df
from tests.builders import INF, NAN, food, create_foods_df, physical_plan
from tests.compare import assert_same_rows

# Case name -> (input column values, expected values after outlier removal).
OUTLIER_CASES = {
    "three values span wide fences": ([1.0, 2.0, 1000.0], [1.0, 2.0, 1000.0]),
    "a value on the fence stays": (
        [1.0, 2.0, 3.0, 4.0, 7.0],
        [1.0, 2.0, 3.0, 4.0, 7.0],
    ),
    "a value beyond the fence goes": ([1.0, 2.0, 3.0, 4.0, 7.5], [1.0, 2.0, 3.0, 4.0]),
    "equal quartiles": ([5.0, 5.0, 5.0, 5.0, 6.0], [5.0] * 4),
    "gaps stay": ([1.0, 2.0, NAN, None], [1.0, 2.0, NAN, None]),
    "only gaps": ([NAN, None], [NAN, None]),
    "one infinity is an outlier": ([1.0, 2.0, 3.0, 4.0, INF], [1.0, 2.0, 3.0, 4.0]),
    "an infinite quartile drops nothing": (
        [-900.0, 2.0, 3.0, INF, INF],
        [-900.0, 2.0, 3.0, INF, INF],
    ),
}


@pytest.mark.parametrize("case", OUTLIER_CASES)
def test_removes_outliers_without_grouping(spark, case):
    values, expected = OUTLIER_CASES[case]
    assert_same_rows(
        remove_outliers(
            create_local_df(spark, zip(values), "`energy-kcal.100g` double")
        ),
        zip(expected),
    )


def test_fences_are_computed_per_group(spark):
    rows = [
        (case, value) for case, (values, _) in OUTLIER_CASES.items() for value in values
    ]
    expected = [
        (case, value) for case, (_, values) in OUTLIER_CASES.items() for value in values
    ]
    assert_same_rows(
        remove_outliers(
            create_local_df(spark, rows, "name string, x double"), by=["name"]
        ),
        expected,
    )


def test_handles_tables_without_rows_or_numeric_values(spark):
    assert remove_outliers(create_local_df(spark, [("x",)], "name string")).count() == 1
    assert preprocess(create_foods_df(spark, [])).count() == 0
    assert clean_by_file(create_foods_df(spark, [])).count() == 0
    assert (
        clean_by_file(create_foods_df(spark, [food(None)]).repartition(2)).count() == 0
    )


def test_fences_report_only_finite_statistics(spark):
    df = create_local_df(
        spark, [(1, 1.0), (2, 2.0), (1000, INF)], "whole int, wild double"
    )
    fences = exact_fences(df, df.columns)
    assert fences == {
        "whole": Fence(3, 1.5, 501.0, -747.75, 1250.25),
        "wild": Fence(3, 1.5),
    }


def test_estimated_quartiles_are_within_rank_error_tolerance(spark):
    values = random.Random(0).sample(range(50_000), 50_000)
    fence = estimated_fences(
        create_local_df(spark, zip([*values, NAN, None]), "x double"), ["x"]
    )["x"]
    assert fence.n_values == 50_000
    assert (fence.q1, fence.q3) == (
        pytest.approx(12_500, abs=50),
        pytest.approx(37_500, abs=50),
    )


def test_only_null_and_nan_are_missing(spark):
    valid_rows = [(INF, "", [None]), (1.0, "unknown", [])]
    rows = [
        *valid_rows,
        (NAN, "a", []),
        (None, "a", []),
        (1.0, None, []),
        (1.0, "a", None),
    ]
    assert_same_rows(
        drop_missing(
            create_local_df(spark, rows, "x double, text string, items array<string>")
        ),
        valid_rows,
    )


def test_grades_are_lowercased_but_not_trimmed(spark):
    grades = ["A", "e", " a", "unknown", "", None, "\N{CYRILLIC SMALL LETTER A}"]
    assert_same_rows(
        encode_labels(create_local_df(spark, zip(grades), f"{LABEL} string")),
        [(0,), (4,)],
    )


def test_ratio_is_null_only_when_denominator_is_zero(spark):
    df = create_local_df(
        spark, [(1, 0.0), (1, -1e-6)], "fat_100g int, carbohydrates_100g double"
    )
    assert_same_rows(add_ratio(df).select(RATIO), [(1e6,), (None,)])


@pytest.mark.parametrize(("grade", "n_kept"), [("unknown", 5), (None, 4)])
def test_invalid_grades_affect_fences_but_null_grades_do_not(spark, grade, n_kept):
    rows = [food(value) for value in (1.0, 2.0, 3.0, 4.0, 100.0)] + [
        food(100.0, grade)
    ] * 3
    assert preprocess(create_foods_df(spark, rows)).count() == n_kept


def test_valid_and_rejected_rows_reconcile_with_input(spark):
    df = create_foods_df(
        spark,
        [*map(food, (1.0, 2.0, 3.0, 4.0, 100.0)), food(NAN, None), food(2.0, " b")],
    )
    preprocessor = Preprocessor.from_document(Preprocessor.fit(df).to_document())
    assert preprocessor.transform(df).columns == [*NUTRIENTS, LABEL, RATIO]
    assert [row.n_rows for row in preprocessor.stage_counts(df).collect()] == [
        7,
        6,
        5,
        5,
        4,
    ]
    assert_same_rows(
        preprocessor.rejected(df).select("reason", "bad_columns"),
        [
            ("missing", ",".join([*NUTRIENTS, LABEL])),
            ("outlier", ",".join(NUTRIENTS)),
            ("invalid_grade", LABEL),
        ],
    )


def test_missing_nutrient_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="fiber_100g"):
        preprocess(create_foods_df(spark, [food(1.0)]).drop("fiber_100g"))


def test_per_file_fences_differ_from_global_fences(spark):
    rows = [food(value, file=1) for value in (1.0, 2.0, 3.0, 4.0, 100.0)]
    rows += [
        food(value, None, file=2) for value in (98.0, 99.0, 100.0, 101.0, 102.0)
    ] + [food(NAN, file=3)]
    assert_same_rows(
        file_cleaning_report(create_foods_df(spark, rows)).drop("data_year", "country"),
        [(1, 5, 5, 4, 0, 1, 0), (2, 5, 5, 5, 0, 0, 0), (3, 1, 0, 0, 0, 0, 0)],
    )


def test_preprocessing_uses_single_pruned_scan_without_shuffle(spark, data_root):
    plan = physical_plan(
        preprocess(spark.read.parquet(f"{data_root}/sf0.001/raw_foods.parquet"))
    )
    assert (
        "Exchange" not in plan and "Python" not in plan and "product_name" not in plan
    )
    assert "PushedFilters: [IsNotNull" in plan
