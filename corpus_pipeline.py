"""Convert raw documents into packed training sequences: `spark-submit corpus_pipeline.py <data folder> <output>`.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's output. Results are materialized as Parquet
in the shared directory, so losing an executor recomputes at most part of one stage. All stages except the last
preserve their input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from larder.llm.exact_dedup import drop_exact_duplicates
from larder.llm.jaccard_join import JaccardJoin
from larder.llm.language_id import fit_language_model
from larder.llm.packing import assemble_sequences
from larder.llm.queries import read_documents, training_pieces
from larder.llm.secret_scan import REDACTION, SecretScanner
from larder.llm.stage_store import StageStore
from larder.session import job_session
from larder.sources.tables import table_path
from larder.workspace import materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labels, then drop documents with no letters or no recognised language."""
    return fit_language_model(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return JaccardJoin().keep_one_per_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and update `n_chars`. No rows are dropped."""
    n_chars = when(col("text").contains(REDACTION), length("text")).otherwise(
        col("n_chars")
    )
    return SecretScanner().redact(docs).withColumn("n_chars", n_chars)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and split them into chunks that fill 4096-token windows, each with the same source mix."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `work_dir` and skip stages completed by an earlier run."""
    store = StageStore(spark, work_dir, table_path(sf_dir, "documents"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = store.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet table with one row per window")
    parser.add_argument(
        "--work-dir",
        help="shared folder that keeps finished stages, so that a stopped run resumes",
    )
    options = parser.parse_args(argv)
    spark = job_session()
    if options.work_dir:
        chunks_df = run_resumable(spark, options.data_dir, options.work_dir)
    else:
        chunks_df = run(spark, options.data_dir)
    assemble_sequences(chunks_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
