"""CLI for the batch jobs and named queries. Run with `python -m larder <command>` or spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.datasets import build_dataset, preprocess_dataset
from larder.jobs.end_to_end import STAGES, TrainingPipeline
from larder.jobs.grading import answer_stored_requests, explain_table, predict_table
from larder.jobs.merging import merge_labelled_files, merge_partitions
from larder.jobs.training import importance_report, train_and_evaluate
from larder.operators.sampling import DEFAULT_SEED, DEFAULT_TEST_SIZE
from larder.plans import cleaning, loading, monitoring, scoring, streams, training
from larder.schema import ID_COLUMNS, LABEL, NUTRIENTS
from larder.session import job_session
from larder.sources.parquet import DEFAULT_REGION, ObjectStore
from larder.sources.sinks import write_table
from larder.training.params import BoostingParams
from larder.training.search import DEFAULT_TRIALS, BayesianSearch

_TUNABLE = (
    "n_estimators",
    "max_depth",
    "learning_rate",
    "subsample",
    "colsample_bytree",
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larder").setLevel(logging.INFO)
    options.run(job_session(), options)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in `larder.plans`, keyed by name."""
    return {
        name: function
        for module in (loading, cleaning, scoring, training, monitoring, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _dataset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Combine raw Parquet files into one dataset, optionally taking an exact-size sample."""
    build_dataset(
        spark,
        options.input,
        options.output,
        options.fraction,
        options.seed,
        _store(options),
    )


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop rows with missing values or outliers, add the fat-to-carbohydrate ratio and encode the grade."""
    column_args = options.keep, options.nutrients, options.label
    preprocess_dataset(
        spark,
        options.input,
        options.output,
        *column_args,
        not options.estimate,
        _store(options),
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean each file in the year and country partitions independently, then merge the results."""
    merge_args = spark, options.input, options.output, options.keep, options.nutrients
    if options.label:
        merge_labelled_files(*merge_args, options.label, _store(options))
    else:
        merge_partitions(*merge_args, _store(options))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the classifier, report test-set metrics and save the model."""
    search = BayesianSearch(n_trials=options.trials) if options.search else None
    train_kwargs = {
        "ids": options.ids,
        "params": _params(options),
        "test_size": options.test_size,
        "search": search,
    }
    train_and_evaluate(
        spark,
        options.input,
        options.output,
        options.label,
        _store(options),
        **train_kwargs,
    )


def _importance(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a saved model's most important features as CSV."""
    importance_report(
        spark, options.input, options.output, options.top_n, _store(options)
    ).show(truncate=False)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score every row of a table with a saved model."""
    predict_table(
        spark,
        options.input,
        options.model,
        options.output,
        options.keep,
        _store(options),
    )


def _explain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the feature contributions for each row's predicted grade."""
    explain_table(
        spark,
        options.input,
        options.model,
        options.output,
        options.keep,
        _store(options),
    )


def _answer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score stored JSON requests with a saved model."""
    answer_stored_requests(
        spark, options.input, options.model, options.output, _store(options)
    )


def _raw_to_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the pipeline from raw files to the feature importance report, skipping completed stages."""
    pipeline_args = (
        options.fraction,
        options.test_size,
        options.seed,
        tuple(options.keep),
        tuple(options.nutrients),
    )
    pipeline = TrainingPipeline(
        options.input, options.output, *pipeline_args, _params(options), _store(options)
    )
    pipeline.run(spark, options.stop_after)
    pipeline.summary(spark).show()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data directory and write the result."""
    data_dir, output_dir = _store(options).resolve(spark, options.input, options.output)
    write_table(
        named_queries()[options.name](spark, data_dir), f"{output_dir}/{options.name}"
    ).show()


def _store(options: argparse.Namespace) -> ObjectStore:
    return ObjectStore(options.bucket, options.region)


def _params(options: argparse.Namespace) -> BoostingParams:
    return BoostingParams(
        seed=options.seed, **{name: getattr(options, name) for name in _TUNABLE}
    )


def _build_parser() -> argparse.ArgumentParser:
    paths, model, columns, seed, sample, fitting = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    paths.add_argument("input", help="path or URI to read")
    paths.add_argument("output", help="path or URI to write")
    paths.add_argument(
        "--bucket", help="paths that start with this name are S3 addresses"
    )
    paths.add_argument("--region", default=DEFAULT_REGION)
    model.add_argument("--model", required=True, help="path or URI of a saved model")
    columns.add_argument(
        "--nutrients", nargs="+", default=NUTRIENTS, help="the measured columns"
    )
    columns.add_argument(
        "--keep", nargs="+", default=(), help="columns to carry along, such as ids"
    )
    seed.add_argument("--seed", type=int, default=DEFAULT_SEED)
    sample.add_argument(
        "--fraction", type=float, help="share of the rows to keep; all by default"
    )
    fitting.add_argument("--test-size", type=float, default=DEFAULT_TEST_SIZE)
    for name in _TUNABLE:
        default = getattr(BoostingParams, name)
        fitting.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )

    parser = argparse.ArgumentParser(prog="larder")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[paths, *parents]
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command("dataset", _dataset, sample, seed)
    preprocess = add_command("preprocess", _preprocess, columns)
    preprocess.add_argument("--label", default=LABEL)
    preprocess.add_argument(
        "--estimate", action="store_true", help="sketch the quartiles in one scan"
    )
    add_command("merge", _merge, columns).add_argument(
        "--label", help="keep and encode this grade, for training"
    )
    train = add_command("train", _train, fitting, seed)
    train.add_argument("--label", default=LABEL)
    train.add_argument(
        "--ids", nargs="+", default=ID_COLUMNS, help="columns that are no features"
    )
    train.add_argument(
        "--search",
        action="store_true",
        help="tune the parameters by Bayesian search first",
    )
    train.add_argument("--trials", type=int, default=DEFAULT_TRIALS)
    add_command("importance", _importance).add_argument(
        "--top-n", type=int, help="features to keep; all by default"
    )
    predict = add_command("predict", _predict, model)
    predict.add_argument(
        "--keep", nargs="+", help="columns to store with the prediction; all by default"
    )
    add_command("explain", _explain, model).add_argument(
        "--keep", nargs="+", default=(), help="columns that name a row"
    )
    add_command("answer", _answer, model)
    raw_to_model = add_command(
        "raw-to-model", _raw_to_model, sample, columns, fitting, seed
    )
    raw_to_model.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in named_queries().items()
    )
    return parser
