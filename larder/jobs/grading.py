"""Batch scoring jobs for food tables and captured requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from larder.functions.values import column
from larder.models.ensemble import TreeEnsemble
from larder.models.explanation import explain_predictions
from larder.models.scoring import Predictor, PredictorSet
from larder.models.store import ModelCatalog, load_model
from larder.operators.grading import gaps_by_brand, grade_gaps, grade_transitions
from larder.operators.requests import (
    BATCH_ENDPOINT,
    score_requests,
    check_requests,
    deduplicate_requests,
    parse_records,
    get_rejected_requests,
    rejected_body,
)
from larder.schema import LABEL, VERSION_KEY
from larder.sources.filesystem import Location
from larder.sources.parquet import ObjectStore, load_table
from larder.sources.sinks import require_non_overlapping_paths, write_table
from larder.sources.tables import repartition_small_input
from larder.workspace import materialize, scratch_scope


def predict_table(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    keep: Sequence[str] | None = None,
    store: ObjectStore = ObjectStore(),
) -> DataFrame:
    """Score every row of a partitioned or unpartitioned table with a saved model."""
    foods, model, output_path = _load_job_inputs(
        spark, input_path, model_path, output_path, store
    )
    return write_predictions(foods, Predictor(spark, model), output_path, keep)


def explain_table(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    keep: Sequence[str] = (),
    store: ObjectStore = ObjectStore(),
) -> DataFrame:
    """Write the signed feature contributions to the grade a saved model predicts for each row."""
    foods, model, output_path = _load_job_inputs(
        spark, input_path, model_path, output_path, store
    )
    return write_table(explain_predictions(foods, model, keep), output_path)


@scratch_scope()
def answer_stored_requests(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    store: ObjectStore = ObjectStore(),
) -> DataFrame:
    """Deduplicate stored requests and score them with a saved model, requiring its feature names as keys.

    Writes the `replies` and `refused` tables under `output_path` and returns `replies`.
    """
    requests, model, output_path = _load_job_inputs(
        spark, requests_path, model_path, output_path, store
    )
    responses_df = _process_distinct_requests(
        requests, Predictor(spark, model), f"{output_path}/refused"
    )
    return write_table(responses_df, f"{output_path}/replies")


def write_predictions(
    foods: DataFrame,
    predictor: Predictor,
    output_path: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Write the `keep` columns (all by default) with each row's `prediction`."""
    keep_columns = map(
        column, foods.drop("prediction").columns if keep is None else keep
    )
    return write_table(
        foods.select(*keep_columns, predictor.prediction(foods).alias("prediction")),
        output_path,
    )


def audit_declared_grades(
    foods: DataFrame, predictor: Predictor, review_path: str
) -> DataFrame:
    """Write foods whose declared grade is better than predicted to `review_path` and return per-brand metrics."""
    gaps_df = materialize(
        grade_gaps(foods, predictor).select(
            *VERSION_KEY, "brand", LABEL, "prediction", "gap"
        ),
        "gaps",
    )
    write_table(gaps_df.filter("gap > 0"), review_path)
    return gaps_by_brand(gaps_df)


def regrade(
    foods: DataFrame,
    old_model: TreeEnsemble,
    new_model: TreeEnsemble,
    changes_path: str,
) -> DataFrame:
    """Score foods with both models in one scan, write those whose grade changes and return transition counts."""
    prediction_columns = (
        Predictor(foods.sparkSession, model).prediction(foods).alias(name)
        for name, model in (
            ("old_prediction", old_model),
            ("new_prediction", new_model),
        )
    )
    scored_df = materialize(
        foods.select(*VERSION_KEY, "country", *prediction_columns), "regraded"
    )
    write_table(scored_df.filter("old_prediction <> new_prediction"), changes_path)
    return grade_transitions(scored_df)


@scratch_scope()
def validate_requests(
    requests: DataFrame, output_path: str, refused_path: str
) -> DataFrame:
    """Write each distinct request's validation status. Rejected requests and their bodies go to `refused_path`."""
    status_df = (
        check_requests(deduplicate_requests(requests))
        .withColumn("body", rejected_body())
        .drop("records")
    )
    status_df = materialize(status_df, "statuses")
    write_table(get_rejected_requests(status_df), refused_path)
    return write_table(status_df.drop("body"), output_path)


@scratch_scope()
def answer_batch_requests(
    requests: DataFrame, predictor: Predictor, replies_path: str, refused_path: str
) -> DataFrame:
    """Write a response for each batch endpoint request. Rejected requests and their bodies go to `refused_path`."""
    responses_df = _process_distinct_requests(
        requests.filter(col("endpoint") == BATCH_ENDPOINT), predictor, refused_path
    )
    return write_table(responses_df.drop("endpoint"), replies_path)


@scratch_scope()
def replay_requests(
    requests: DataFrame, catalog: ModelCatalog, output_path: str
) -> DataFrame:
    """Score each captured record with the model that was live at request time and write results partitioned by day."""
    records_df = parse_records(requests, in_place=True).withColumns(
        {
            "model_id": catalog.live_at(col("received_at")),
            "request_day": to_date("received_at"),
        }
    )
    predictors = PredictorSet(requests.sparkSession, catalog.load(catalog.history))
    scored_df = records_df.withColumn(
        "prediction", predictors.prediction(records_df, col("model_id"))
    )
    return write_table(scored_df, output_path, ["request_day"])


def _load_job_inputs(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    store: ObjectStore,
) -> tuple[DataFrame, TreeEnsemble, str]:
    """Return the input table, model and resolved output path, checking that the output overlaps neither input."""
    input_path, model_path, output_path = store.resolve(
        spark, input_path, model_path, output_path
    )
    for source_path in (input_path, model_path):
        require_non_overlapping_paths(
            Location(spark, source_path), Location(spark, output_path)
        )
    return (
        repartition_small_input(load_table(spark, input_path, store), input_path),
        load_model(spark, model_path),
        output_path,
    )


def _process_distinct_requests(
    requests: DataFrame, predictor: Predictor, refused_path: str
) -> DataFrame:
    responses_df = materialize(
        score_requests(deduplicate_requests(requests), predictor).drop("predictions"),
        "answers",
    )
    write_table(get_rejected_requests(responses_df), refused_path)
    return responses_df.select(
        "request_id", "endpoint", "status", "n_records", "response"
    )
