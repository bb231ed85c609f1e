"""Operators for graded foods: grade profiles, label imputation and auditing, and healthier product rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    row_number,
    when,
)

from larder.functions.nutrition import encode_grade, decode_grade
from larder.functions.values import all_of, column, count_missing
from larder.models.scoring import Predictor
from larder.operators.cleaning import drop_missing, filter_valid_labels
from larder.operators.quantiles import column_quantiles
from larder.schema import GRADE_CODES, LABEL, NUTRIENTS, RATIO

OPTIONS_PER_CATEGORY = 3


def grade_profile(preprocessed: DataFrame) -> DataFrame:
    """Return the food count, share of all foods, mean sugar and exact median ratio for each grade."""
    ratios = preprocessed.select(
        *(when(col(LABEL) == code, col(RATIO)).alias(str(code)) for code in GRADE_CODES)
    )
    medians = [
        ranked.quantile(0.5)
        for ranked in column_quantiles(ratios, ratios.columns, [0.5]).values()
    ]
    stats_df = preprocessed.groupBy(col(LABEL).cast("int").alias("grade")).agg(
        count("*").alias("n_foods"), avg("sugars_100g").alias("mean_sugars")
    )
    return stats_df.select(
        "grade",
        "n_foods",
        expr("n_foods / sum(n_foods) OVER () AS share"),
        "mean_sugars",
        get(lit(medians).cast("array<double>"), "grade").alias("median_ratio"),
    )


def grade_distribution(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count foods per group and predicted grade, with each grade's share of the group."""
    counts_df = scored.groupBy(*by, "prediction").agg(count("*").alias("n_foods"))
    return counts_df.withColumn(
        "share", col("n_foods") / F.sum("n_foods").over(Window.partitionBy(*by))
    )


def fill_missing_grades(foods: DataFrame, predictor: Predictor) -> DataFrame:
    """Append `grade_letter`, `grade_source` and `n_missing`. Only foods without a valid grade are scored."""
    grade_code = encode_grade(col(LABEL))
    declared_df = foods.filter(grade_code.isNotNull()).withColumns(
        {"grade_letter": decode_grade(grade_code), "grade_source": lit("declared")}
    )
    predicted_df = foods.filter(grade_code.isNull()).withColumns(
        {
            "grade_letter": decode_grade(predictor.prediction(foods)),
            "grade_source": lit("predicted"),
        }
    )
    return declared_df.unionByName(predicted_df).withColumn(
        "n_missing", count_missing(foods, NUTRIENTS)
    )


def grade_gaps(foods: DataFrame, predictor: Predictor) -> DataFrame:
    """Score complete, validly graded foods and add `gap`, which is positive if the label is better than predicted."""
    scored = predictor.transform(filter_valid_labels(drop_missing(foods, NUTRIENTS)))
    return scored.withColumn("gap", col("prediction") - encode_grade(col(LABEL)))


def gaps_by_brand(gaps: DataFrame) -> DataFrame:
    """Aggregate the gaps between declared and predicted grades by brand. Null brands map to the empty string."""
    return gaps.groupBy(coalesce("brand", lit("")).alias("brand")).agg(
        count("*").alias("n_rows"),
        count_if(col("gap") > 0).alias("n_flattering"),
        count_if(col("gap") < 0).alias("n_modest"),
        avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
    )


def healthier_options(
    foods: DataFrame, predictor: Predictor, n_options: int = OPTIONS_PER_CATEGORY
) -> DataFrame:
    """Return the top `n_options` products per country and category, ranked by predicted grade, then sugar.

    Each product is ranked on the worst grade and highest sugar across its versions. Spark applies the rank limit
    before the window shuffle, so a large category does not cause skew.
    """
    valid_nutrients = all_of(
        (column(name) >= 0) & (column(name) < float("inf")) for name in NUTRIENTS
    )
    products = (
        predictor.transform(foods.filter((col("category") != "") & valid_nutrients))
        .groupBy("country", "category", "product_id")
        .agg(
            F.max("prediction").alias("prediction"),
            F.max("sugars_100g").alias("sugars_100g"),
        )
    )
    category_window = Window.partitionBy("country", "category").orderBy(
        "prediction", "sugars_100g", "product_id"
    )
    ranked_df = products.select(
        "country",
        "category",
        row_number().over(category_window).alias("option_rank"),
        "product_id",
        "prediction",
        "sugars_100g",
    )
    return ranked_df.filter(col("option_rank") <= n_options)


def grade_transitions(regraded: DataFrame) -> DataFrame:
    """Count rows and distinct products per country, `old_prediction` and `new_prediction`."""
    return regraded.groupBy("country", "old_prediction", "new_prediction").agg(
        count("*").alias("n_rows"), count_distinct("product_id").alias("n_products")
    )
