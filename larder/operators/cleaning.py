"""Clean raw food data into model-ready rows, either globally or per file."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from larder.functions.nutrition import RATIO_INPUTS, fat_carb_ratio, encode_grade
from larder.functions.values import (
    column,
    finite_or_null,
    is_complete,
    is_missing,
    quoted,
)
from larder.operators.outliers import (
    Fence,
    Fences,
    estimated_fences,
    exact_fences,
    flag_group_outliers,
    is_outlier,
    remove_outliers,
)
from larder.schema import FILE_KEY, LABEL, NUTRIENTS, RATIO, require_columns


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order. Raise `MissingColumnsError` if any are absent."""
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def cast_to_double(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the named columns to double, so the output schema is the same even if a source stores integers."""
    dtypes = dict(df.dtypes)
    casts = {
        name: column(name).cast("double") for name in names if dtypes[name] != "double"
    }
    return df.withColumns(casts) if casts else df


def drop_missing(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the named columns (default: all columns)."""
    return df.filter(is_complete(df, df.columns if names is None else names))


def add_ratio(df: DataFrame) -> DataFrame:
    """Append the fat-to-carbohydrate ratio."""
    require_columns(df, RATIO_INPUTS)
    return df.withColumn(RATIO, fat_carb_ratio())


def filter_valid_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows whose grade is a letter from a to e (case-insensitive)."""
    return df.filter(encode_grade(column(label)).isNotNull())


def encode_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows with a valid grade and replace the letter with its fixed numeric code."""
    return filter_valid_labels(df, label).withColumn(
        label, encode_grade(column(label)).cast("bigint")
    )


@dataclass(frozen=True)
class Preprocessor:
    """Drops incomplete rows, then outliers, appends the ratio and encodes the grade.

    The order matters: rows with an invalid grade contribute to the fences, while rows without a grade do not. Once
    fitted, every step is a row-wise expression, so it works on batch and streaming DataFrames without a shuffle.
    """

    fences: Fences
    label: str = LABEL

    @classmethod
    def fit(
        cls,
        foods: DataFrame,
        nutrients: Sequence[str] = NUTRIENTS,
        label: str = LABEL,
        exact: bool = True,
    ) -> "Preprocessor":
        complete_df = drop_missing(select_columns(foods, [*nutrients, label]))
        return cls(
            (exact_fences if exact else estimated_fences)(complete_df, nutrients), label
        )

    @classmethod
    def from_document(cls, document: Mapping) -> "Preprocessor":
        return cls(
            {name: Fence(**fence) for name, fence in document["fences"].items()},
            document["label"],
        )

    def to_document(self) -> dict:
        return {
            "fences": {name: vars(fence) for name, fence in self.fences.items()},
            "label": self.label,
        }

    @property
    def inputs(self) -> list[str]:
        return [*self.fences, self.label]

    def transform(self, foods: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return cleaned rows with the `keep` passthrough columns, the nutrients, the grade code and the ratio."""
        complete_df = drop_missing(
            select_columns(foods, [*keep, *self.inputs]), self.inputs
        )
        inliers_df = cast_to_double(
            complete_df.filter(~is_outlier(self.fences)), self.fences
        )
        return encode_labels(add_ratio(inliers_df), self.label)

    def stage_counters(self, foods: DataFrame) -> dict[str, Column]:
        """Return one aggregate expression per stage, in order, counting the rows of `foods` left after it."""
        complete = is_complete(foods, self.inputs)
        is_inlier = complete & ~is_outlier(self.fences)
        return {
            "loaded": count("*"),
            "drop_missing": count_if(complete),
            "remove_outliers": count_if(is_inlier),
            "ratio_feature": count_if(is_inlier),
            "encode_labels": count_if(
                is_inlier & encode_grade(column(self.label)).isNotNull()
            ),
        }

    def stage_counts(self, foods: DataFrame) -> DataFrame:
        """Return one row (step_no, stage, n_rows) per stage, computed in a single scan."""
        steps = (
            struct(
                lit(index).alias("step_no"),
                lit(stage).alias("stage"),
                counter.alias("n_rows"),
            )
            for index, (stage, counter) in enumerate(self.stage_counters(foods).items())
        )
        return foods.agg(array(*steps).alias("steps")).select(inline("steps"))

    def rejected(self, foods: DataFrame) -> DataFrame:
        """Return the rows that `transform` drops, with the first failed check and the columns that failed it."""
        incomplete = ~is_complete(foods, self.inputs)
        has_outlier = is_outlier(self.fences)
        missing = _matching_condition_names(
            {name: is_missing(foods, name) for name in self.inputs}
        )
        outliers = _matching_condition_names(
            {name: is_outlier({name: fence}) for name, fence in self.fences.items()}
        )
        return foods.filter(
            incomplete | has_outlier | encode_grade(column(self.label)).isNull()
        ).withColumns(
            {
                "reason": when(incomplete, "missing")
                .when(has_outlier, "outlier")
                .otherwise("invalid_grade"),
                "bad_columns": when(incomplete, missing)
                .when(has_outlier, outliers)
                .otherwise(self.label),
            }
        )

    def row_kind(self, foods: DataFrame) -> Column:
        """Classify each row as 'missing', 'outlier' or 'clean', using only the nutrient columns."""
        incomplete = ~is_complete(foods, self.fences)
        return (
            when(incomplete, "missing")
            .when(is_outlier(self.fences), "outlier")
            .otherwise("clean")
        )


def preprocess(foods: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fit exact fences on `foods` and return its model-ready rows."""
    return Preprocessor.fit(foods).transform(foods, keep)


def clean_by_file(
    foods: DataFrame,
    file_key: Sequence[str] = FILE_KEY,
    keep: Sequence[str] = (),
    nutrients: Sequence[str] = NUTRIENTS,
) -> DataFrame:
    """Drop incomplete rows, remove outliers using per-file fences, and append the ratio.

    Output columns: `file_key`, `keep`, the nutrients and the ratio. Grades are ignored.
    """
    complete_df = drop_missing(
        select_columns(foods, [*file_key, *keep, *nutrients]), nutrients
    )
    return add_ratio(
        remove_outliers(cast_to_double(complete_df, nutrients), nutrients, by=file_key)
    )


def file_cleaning_report(
    foods: DataFrame,
    file_key: Sequence[str] = FILE_KEY,
    nutrients: Sequence[str] = NUTRIENTS,
) -> DataFrame:
    """Count, per file, the rows `clean_by_file` keeps and the rows where per-file and global fences disagree.

    A file in the wrong units is internally consistent, so it shows up as a large `n_file_only`.
    """
    complete_df = drop_missing(
        select_columns(foods, [*file_key, *nutrients]), nutrients
    )
    flagged_df = flag_group_outliers(complete_df, nutrients, file_key).select(
        *file_key,
        "n_flat",
        (~col("is_group_outlier")).alias("passes_own"),
        (~is_outlier(exact_fences(complete_df, nutrients))).alias("passes_global"),
    )
    incomplete_df = foods.filter(~is_complete(foods, nutrients)).select(*file_key)
    passes_file = col("passes_own")
    passes_global = col("passes_global")
    return (
        flagged_df.unionByName(incomplete_df, allowMissingColumns=True)
        .groupBy(*file_key)
        .agg(
            count("*").alias("n_loaded"),
            count(passes_file).alias("n_complete"),
            count_if(passes_file).alias("n_kept"),
            count_if(passes_file & ~passes_global).alias("n_file_only"),
            count_if(passes_global & ~passes_file).alias("n_global_only"),
            coalesce(F.max("n_flat"), lit(0)).alias("n_flat"),
        )
    )


def nutrient_coverage(
    foods: DataFrame, by: Sequence[str], nutrients: Sequence[str] = NUTRIENTS
) -> DataFrame:
    """Return the row count, missing count, and finite minimum and maximum per group and nutrient."""
    nutrient_stats = (
        struct(
            lit(name).alias("feature"),
            count("*").alias("n_rows"),
            count_if(is_missing(foods, name)).alias("n_missing"),
            F.min(finite_or_null(column(name))).alias("min_value"),
            F.max(finite_or_null(column(name))).alias("max_value"),
        )
        for name in nutrients
    )
    return (
        foods.groupBy(*by)
        .agg(array(*nutrient_stats).alias("figures"))
        .select(*by, inline("figures"))
    )


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
