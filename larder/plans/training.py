"""Queries that fit models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr, lit, when

from larder.functions.nutrition import encode_grade
from larder.functions.values import count_missing
from larder.jobs import datasets, grading, merging, training
from larder.jobs.end_to_end import TrainingPipeline
from larder.models.inspection import rank_features
from larder.models.scoring import Predictor
from larder.models.store import save_model
from larder.operators.cleaning import add_ratio, encode_labels
from larder.operators.sampling import stored_draws
from larder.plans.inputs import (
    QUICK_PARAMS,
    N_REPORTED_FEATURES,
    load_model_catalog,
    output_path,
    load_preprocessed_foods,
    read_raw_foods,
    raw_foods_path,
    create_registry_with_current_model,
)
from larder.schema import FEATURES, FILE_KEY, GRADE_CODES, LABEL, NUTRIENTS
from larder.sources.filesystem import Location
from larder.sources.raw_files import export_raw_files
from larder.sources.tables import read_table, create_local_df
from larder.training.boosting import fit_model, fit_resumable
from larder.training.data import TrainingData
from larder.training.experiments import Experiments
from larder.training.params import BoostingParams
from larder.training.search import DEFAULT_SPACE, BayesianSearch, Range, SearchResult
from larder.training.validation import CrossValidation, mean_accuracy
from larder.workspace import materialize

EMBEDDING_WIDTH = 64
# Hyperparameter search limited to small models, for initial exploration of a new dataset.
QUICK_SEARCH = BayesianSearch(
    {
        "n_estimators": Range(5, 15),
        "max_depth": Range(2, 4),
        "learning_rate": DEFAULT_SPACE["learning_rate"],
    },
    n_trials=12,
)

_GRADE_EXPR = f"int({LABEL}) AS grade"


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default classifier and return its training accuracy and log loss after each boosting round."""
    foods_df = materialize(load_preprocessed_foods(spark, data_dir), "preprocessed")
    return Predictor(
        spark, fit_model(foods_df, FEATURES, LABEL, classes=GRADE_CODES)
    ).quality_by_round(foods_df, LABEL)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default model, and return each preprocessed food's train/test subset and prediction."""
    result = _train_from_files(spark, data_dir)
    scored_df = Predictor(spark, result.model).transform(result.rows)
    return scored_df.selectExpr("product_id", _GRADE_EXPR, "subset", "prediction")


def tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full hyperparameter search and return its 32 trials, with the refitted best model's test accuracy."""
    result = _train_from_files(spark, data_dir, BayesianSearch())
    split_sizes_df = result.rows.selectExpr(
        "count_if(subset = 'train') AS n_train", "count_if(subset = 'test') AS n_test"
    )
    return _trials_table(spark, result.search).select(
        "*",
        *(
            lit(size).cast("bigint").alias(name)
            for name, size in split_sizes_df.first().asDict().items()
        ),
        when(col("is_best"), result.test_accuracy)
        .cast("double")
        .alias("test_accuracy"),
    )


def bayesian_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full search and refit the best model on all preprocessed foods, then save it and return the 32 trials."""
    foods_df = stored_draws(load_preprocessed_foods(spark, data_dir))
    result = BayesianSearch().run(
        CrossValidation(foods_df, FEATURES, LABEL, GRADE_CODES)
    )
    save_model(
        spark,
        fit_model(foods_df, FEATURES, LABEL, result.best_params, GRADE_CODES),
        output_path(spark, "model"),
    )
    return _trials_table(spark, result)


def search_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the quick search halfway, resume it from its trial log and return all trials."""
    cv = CrossValidation(
        load_preprocessed_foods(spark, data_dir), FEATURES, LABEL, GRADE_CODES
    )
    trial_log = Location(spark, output_path(spark, "trials"))
    QUICK_SEARCH.run(cv, log=trial_log, stop_after=QUICK_SEARCH.n_trials // 2)
    rows = [
        (
            trial.number,
            trial.attempt,
            cv.n_rows,
            *trial.settings.values(),
            trial.cv_accuracy,
        )
        for trial in QUICK_SEARCH.run(cv, log=trial_log).trials
    ]
    params_schema = "n_estimators int, max_depth int, learning_rate double"
    return create_local_df(
        spark,
        rows,
        f"trial int, attempt int, n_rows bigint, {params_schema}, cv_accuracy double",
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy on each of three stratified folds for one configuration with row and feature subsampling."""
    params = BoostingParams(
        n_estimators=50,
        max_depth=3,
        learning_rate=0.3,
        subsample=0.8,
        colsample_bytree=0.8,
    )
    cv = CrossValidation(
        load_preprocessed_foods(spark, data_dir), FEATURES, LABEL, GRADE_CODES
    )
    scores = cv.score(params)
    cv_accuracy = mean_accuracy(scores)
    return create_local_df(
        spark,
        [
            (
                score.fold,
                cv.n_rows,
                score.n_test,
                score.n_correct,
                score.accuracy,
                cv_accuracy,
            )
            for score in scores
        ],
        "fold int, n_rows bigint, n_test bigint, n_correct bigint, accuracy double, mean_accuracy double",
    )


def train_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a binary classifier and return each preprocessed food's probability of being graded A or B."""
    foods_df = load_preprocessed_foods(spark, data_dir, ["product_id"]).withColumn(
        "healthy", expr(f"int({LABEL} <= 1)")
    )
    model_path = output_path(spark, "model")
    result = training.train_on_table(
        foods_df.drop(LABEL), model_path, "healthy", classes=(0, 1), params=QUICK_PARAMS
    )
    probability = Predictor(spark, result.model).likelihoods(result.rows)[
        "probabilities"
    ][1]
    scored_df = result.rows.select(
        "product_id", "healthy", "subset", probability.alias("probability")
    )
    return scored_df.withColumn("prediction", expr("int(probability > 0.5)"))


def train_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without dropping missing values or outliers, and score every food that has a valid label."""
    foods_df = read_raw_foods(spark, data_dir).select("product_id", *NUTRIENTS, LABEL)
    labelled_df = add_ratio(encode_labels(foods_df))
    result = training.train_on_table(
        labelled_df,
        output_path(spark, "model"),
        classes=GRADE_CODES,
        params=QUICK_PARAMS,
    )
    input_df = result.rows.withColumn("n_missing", count_missing(foods_df, NUTRIENTS))
    scored_df = Predictor(spark, result.model).transform(input_df)
    return scored_df.selectExpr(
        "product_id", _GRADE_EXPR, "n_missing", "subset", "prediction"
    )


def train_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled embeddings, one feature per dimension, and return each row's predicted class and confidence."""
    features = [f"element_{i}" for i in range(EMBEDDING_WIDTH)]
    embeddings_df = (
        read_table(spark, data_dir, "embeddings")
        .filter(f"label IS NOT NULL AND array_size(embedding) = {EMBEDDING_WIDTH}")
        .selectExpr(
            "vec_id",
            "label",
            *(f"embedding[{i}] AS {name}" for i, name in enumerate(features)),
        )
    )
    scores = Predictor(
        spark, fit_model(embeddings_df, features, "label", QUICK_PARAMS)
    ).likelihoods(embeddings_df)
    scored_df = embeddings_df.select("vec_id", "label", scores.alias("scored"))
    confidence = array_max("scored.probabilities").alias("confidence")
    return scored_df.select("vec_id", "label", "scored.prediction", confidence)


def train_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log loss by round for an uninterrupted fit and for one stopped halfway and resumed from a checkpoint."""
    params = replace(QUICK_PARAMS, subsample=0.8, colsample_bytree=0.8)
    foods_df = stored_draws(load_preprocessed_foods(spark, data_dir), params.seed)
    training_data = TrainingData(foods_df, FEATURES, LABEL, GRADE_CODES)

    def fit_and_compute_loss(run_name: str, stop_rounds: list[int]) -> DataFrame:
        checkpoint_path = output_path(spark, "progress")
        for stop_round in [*stop_rounds, params.n_estimators]:
            model = fit_resumable(
                training_data, params, checkpoint_path, stop_after=stop_round
            )
        save_model(spark, model, output_path(spark, "model"))
        metrics_df = Predictor(spark, model).quality_by_round(foods_df, LABEL)
        return metrics_df.select(
            lit(run_name).alias("run_name"), "boost_round", "n_rows", "log_loss"
        )

    return fit_and_compute_loss("straight", []).unionByName(
        fit_and_compute_loss("resumed", [params.n_estimators // 2])
    )


def refresh_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the current model's leaf values on the preprocessed foods."""
    foods_df = load_preprocessed_foods(spark, data_dir)
    registry = create_registry_with_current_model(spark, data_dir)
    return training.refresh_serving_model(foods_df, registry)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with a newly trained one on the same test set, and report which is chosen to serve."""
    foods_df = load_preprocessed_foods(spark, data_dir, ["product_id"])
    return training.retrain_and_promote(
        foods_df, create_registry_with_current_model(spark, data_dir)
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy after training on 1/16, 1/4 and all of the training set."""
    return _create_experiments(load_preprocessed_foods(spark, data_dir)).learning_curve(
        [0.0625, 0.25, 1.0]
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's accuracy using a model trained on the preceding years."""
    return _create_experiments(
        load_preprocessed_foods(spark, data_dir, ["data_year"])
    ).backtest("data_year")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's five most important features, computed directly from its stored nodes."""
    return _rank_current_features(spark, data_dir, N_REPORTED_FEATURES)


def retrain_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy after retraining on the current model's top four and top eight features."""
    ranked_features = [
        row.feature
        for row in _rank_current_features(spark, data_dir)
        .orderBy("importance_rank")
        .collect()
    ]
    return _create_experiments(load_preprocessed_foods(spark, data_dir)).top_features(
        ranked_features, [4, 8]
    )


def merge_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the merged foods, then score them and a later delivery. Steps run independently and share only URIs."""
    raw_uri, resent_uri, merged_uri, model_uri, graded_uri = (
        Location(spark, output_path(spark, name)).uri
        for name in ("raw", "delivery", "merged", "model", "graded")
    )
    for name, root in (("raw_foods", raw_uri), ("resent_foods", resent_uri)):
        foods_df = read_table(spark, data_dir, name).select(
            *FILE_KEY, "product_id", *NUTRIENTS, LABEL
        )
        export_raw_files(foods_df, root, output_path(spark, "staging"))
    merging.merge_labelled_files(spark, raw_uri, merged_uri)
    result = training.train_and_evaluate(
        spark, merged_uri, model_uri, classes=GRADE_CODES
    )
    new_scored_df = grading.predict_table(
        spark,
        resent_uri,
        model_uri,
        graded_uri,
        keep=["product_id", "year", "country", LABEL],
    )

    merged_scored_df = Predictor(spark, result.model).transform(result.rows)
    return merged_scored_df.selectExpr(
        "product_id", "data_year", "country", _GRADE_EXPR, "subset", "prediction"
    ).union(
        new_scored_df.select(
            "product_id",
            "year",
            "country",
            encode_grade(col(LABEL)),
            lit("new"),
            "prediction",
        )
    )


def raw_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stage metrics from raw foods to the importance report, stopping and resuming after preprocessing."""
    pipeline = TrainingPipeline(
        raw_foods_path(data_dir), output_path(spark, "stages"), ids=("product_id",)
    )
    pipeline.run(spark, stop_after="preprocessed")
    pipeline.run(spark)
    return pipeline.summary(spark)


def _train_from_files(
    spark: SparkSession, data_dir: str, search: BayesianSearch | None = None
) -> training.TrainingResult:
    table_path = output_path(spark, "preprocessed")
    datasets.preprocess_dataset(
        spark, raw_foods_path(data_dir), table_path, keep=["product_id"]
    )
    model_path = output_path(spark, "model")
    return training.train_and_evaluate(
        spark, table_path, model_path, classes=GRADE_CODES, search=search
    )


def _trials_table(spark: SparkSession, found: SearchResult) -> DataFrame:
    rows = [
        (trial.number, *trial.settings.values(), trial.cv_accuracy, trial is found.best)
        for trial in found.trials
    ]
    params_schema = "n_estimators int, max_depth int, learning_rate double, subsample double, colsample_bytree double"
    return create_local_df(
        spark, rows, f"trial int, {params_schema}, cv_accuracy double, is_best boolean"
    )


def _rank_current_features(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    catalog = load_model_catalog(spark, data_dir)
    current = catalog.history[-1]
    return rank_features(
        catalog.nodes.filter(col("model_id") == current.model_id),
        current.feature_names,
        top_n,
    )


def _create_experiments(df: DataFrame) -> Experiments:
    return Experiments(df, FEATURES, LABEL, GRADE_CODES, QUICK_PARAMS)
