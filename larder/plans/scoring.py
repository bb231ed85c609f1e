"""Queries that score foods and requests with the deployed models, and that evaluate and explain those models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, explode, lit, row_number

from larder.functions.nutrition import encode_grade
from larder.jobs import grading as grading_jobs
from larder.jobs import merging, training
from larder.models import explanation, inspection, permutation, scoring, store
from larder.operators import evaluation, grading, requests
from larder.operators.cleaning import Preprocessor, filter_valid_labels
from larder.plans.inputs import (
    N_REPORTED_FEATURES,
    read_captured_records,
    read_captured_requests,
    load_current_predictor,
    load_model_catalog,
    output_path,
    load_preprocessed_foods,
    read_raw_foods,
)
from larder.schema import FEATURES, GRADE_CODES, GRADES, LABEL, VERSION_KEY
from larder.sources.sinks import write_table


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the current model's features from the raw foods in model order, deriving the ratio feature."""
    feature_names = load_model_catalog(spark, data_dir).history[-1].feature_names
    return scoring.align_features(
        read_raw_foods(spark, data_dir), feature_names, keep=["product_id"]
    )


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a grade for every raw food with the current model."""
    foods_df = read_raw_foods(spark, data_dir, spread=True)
    predictor = load_current_predictor(spark, data_dir)
    return grading_jobs.write_predictions(
        foods_df, predictor, output_path(spark, "predictions"), VERSION_KEY
    )


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted grade and per-grade probabilities for every raw food."""
    foods_df = read_raw_foods(spark, data_dir, spread=True)
    scored_df = foods_df.select(
        *VERSION_KEY,
        load_current_predictor(spark, data_dir).likelihoods(foods_df).alias("scored"),
    )
    probability_exprs = (
        f"scored.probabilities[{code}] AS p_{grade}"
        for code, grade in enumerate(GRADES)
    )
    return scored_df.selectExpr(
        *VERSION_KEY, "scored.prediction AS prediction", *probability_exprs
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the current model's predicted grade for every raw food."""
    foods_df = read_raw_foods(spark, data_dir, spread=True)
    model = load_model_catalog(spark, data_dir).current()
    return write_table(
        explanation.explain_predictions(foods_df, model, VERSION_KEY),
        output_path(spark, "explanations"),
    )


def format_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the prediction for every raw food as the service's JSON response."""
    foods_df = read_raw_foods(spark, data_dir, spread=True)
    response = requests.single_reply(
        load_current_predictor(spark, data_dir).prediction(foods_df)
    )
    return foods_df.select(*VERSION_KEY, response.alias("response"))


def merge_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and score the foods, and return the predicted grade distribution by year and country."""
    foods_df = read_raw_foods(spark, data_dir, spread=True)
    predictor = load_current_predictor(spark, data_dir)
    scored_df = merging.merge_and_score(
        foods_df, predictor, output_path(spark, "scored")
    )
    return grading.grade_distribution(scored_df, merging.PARTITION_COLUMNS)


def fill_missing_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw food's declared grade letter, falling back to the prediction if it is missing or invalid."""
    graded_df = grading.fill_missing_grades(
        read_raw_foods(spark, data_dir, spread=True),
        load_current_predictor(spark, data_dir),
    )
    graded_df = graded_df.select(
        *VERSION_KEY, "grade_letter", "grade_source", "n_missing"
    )
    return write_table(graded_df, output_path(spark, "graded"))


def declared_grade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and predicted grades by brand."""
    foods_df = read_raw_foods(spark, data_dir, spread=True)
    predictor = load_current_predictor(spark, data_dir)
    return grading_jobs.audit_declared_grades(
        foods_df, predictor, output_path(spark, "review")
    )


def healthier_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-graded products per category and country."""
    return grading.healthier_options(
        read_raw_foods(spark, data_dir, spread=True),
        load_current_predictor(spark, data_dir),
    )


def model_grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade transitions from the previous model to the current one, or no rows if there is only one model."""
    catalog = load_model_catalog(spark, data_dir)
    foods_df = read_raw_foods(spark, data_dir, spread=True)
    models = list(catalog.load(catalog.history[-2:]).values())
    input_df = foods_df.filter(lit(len(models) == 2))
    return grading_jobs.regrade(
        input_df, models[0], models[-1], output_path(spark, "changes")
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each captured request, with the reason for any rejection."""
    paths = output_path(spark, "statuses"), output_path(spark, "refused")
    return grading_jobs.validate_requests(
        read_captured_requests(spark, data_dir), *paths
    )


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid requests into typed records."""
    return read_captured_records(spark, data_dir).select(
        "request_id", "record_no", "received_at", *FEATURES
    )


def answer_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to every captured batch request."""
    paths = output_path(spark, "replies"), output_path(spark, "refused")
    requests_df = read_captured_requests(spark, data_dir)
    predictor = load_current_predictor(spark, data_dir)
    return grading_jobs.answer_batch_requests(requests_df, predictor, *paths)


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each captured record with the model that was serving when it was received."""
    catalog = load_model_catalog(spark, data_dir)
    scored_df = grading_jobs.replay_requests(
        read_captured_requests(spark, data_dir), catalog, output_path(spark, "served")
    )
    return scored_df.select("request_id", "record_no", "model_id", "prediction")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's accuracy on the preprocessed foods."""
    return evaluation.accuracy(_score_raw_foods(spark, data_dir), LABEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's per-grade and average precision, recall and F1 on the preprocessed foods."""
    return evaluation.classification_report(_score_raw_foods(spark, data_dir), LABEL)


def accuracy_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's accuracy and macro F1 by year and country."""
    return evaluation.accuracy_and_f1(
        _score_raw_foods(spark, data_dir), LABEL, merging.PARTITION_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate declared and predicted grades separately for clean rows, outliers and rows with missing values."""
    foods_df = read_raw_foods(spark, data_dir, spread=True)
    derived_columns = {
        "row_kind": Preprocessor.fit(foods_df).row_kind(foods_df),
        "grade": encode_grade(col(LABEL)),
    }
    scored_df = load_current_predictor(spark, data_dir).transform(
        filter_valid_labels(foods_df).withColumns(derived_columns)
    )
    return evaluation.confusion_matrix(
        scored_df, "grade", GRADE_CODES, "row_kind", ["clean", "outlier", "missing"]
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all deployed models by accuracy on the same preprocessed foods."""
    catalog = load_model_catalog(spark, data_dir)
    predictors = scoring.PredictorSet(spark, catalog.load(catalog.history))
    metrics_df = predictors.quality(
        load_preprocessed_foods(spark, data_dir, spread=True), LABEL
    ).drop("n_correct")
    return metrics_df.withColumn(
        "model_rank", row_number().over(Window.orderBy(desc("accuracy"), "model_id"))
    )


def log_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and log loss of the current model truncated after each boosting round."""
    foods_df = load_preprocessed_foods(spark, data_dir, spread=True)
    metrics_df = load_current_predictor(spark, data_dir).quality_by_round(
        foods_df, LABEL
    )
    return metrics_df.select("boost_round", "accuracy", "log_loss")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the current model's accuracy when each feature is permuted."""
    predictor = load_current_predictor(spark, data_dir)
    foods_df = load_preprocessed_foods(spark, data_dir)
    return permutation.permutation_importance(predictor, foods_df, LABEL)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain-based feature importance for every deployed model."""
    catalog = load_model_catalog(spark, data_dir)
    features_df = catalog.versions.select(
        "model_id", explode("feature_names").alias("feature")
    )
    return inspection.gain_importance(catalog.nodes, features_df, by=["model_id"])


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current model and write a CSV report of its five most important features."""
    model_path = output_path(spark, "model")
    store.save_model(spark, load_model_catalog(spark, data_dir).current(), model_path)
    return training.importance_report(
        spark, model_path, output_path(spark, "importance"), N_REPORTED_FEATURES
    )


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tree statistics for every deployed model after a save/load round trip."""
    catalog = load_model_catalog(spark, data_dir)
    node_dfs = []
    for model_id, model in catalog.load(catalog.history).items():
        path = output_path(spark, "model")
        store.save_model(spark, model, path)
        manifest, nodes_df = store.read_model(spark, path)
        feature_names = lit(",".join(manifest["feature_names"]))
        node_dfs.append(
            nodes_df.withColumns(
                {
                    "model_id": lit(model_id).cast("bigint"),
                    "feature_names": feature_names,
                }
            )
        )
    trees_df = inspection.describe_trees(
        reduce(DataFrame.unionByName, node_dfs), by=["model_id", "feature_names"]
    )
    key_columns = ["model_id", "boost_round", "class_code"]
    return trees_df.select(*key_columns, *trees_df.drop(*key_columns).columns)


def _score_raw_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    foods_df = load_preprocessed_foods(
        spark, data_dir, merging.PARTITION_COLUMNS, spread=True
    )
    return load_current_predictor(spark, data_dir).transform(foods_df)
