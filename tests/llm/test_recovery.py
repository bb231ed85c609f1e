"""Test that results are unchanged when shuffle output is lost mid-job, as happens on executor loss."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from larder.llm import queries
from larder.llm.chat import format_conversations
from larder.sources.tables import read_table

POLL_SECONDS = 0.002


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all map output once during each job, and assert that at least one stage was retried."""
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()

    def drop_map_outputs() -> set[int]:
        seen_jobs = set()
        while not stop_event.wait(POLL_SECONDS):
            if new_jobs := set(tracker.getActiveJobsIds()) - seen_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                seen_jobs |= new_jobs
        return seen_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield
        finally:
            stop_event.set()
    stages = (
        tracker.getStageInfo(stage)
        for job in future.result()
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert any(stage.currentAttemptId > 0 for stage in stages if stage)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_conversations(read_table(spark, data_dir, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        formatted_conversations,
        queries.url_verdicts,
        queries.exact_copies,
        queries.repeated_passages,
        pytest.param(corpus_pipeline.run, marks=pytest.mark.slow),
    ],
)
def test_results_are_unchanged_after_stage_retries(spark, data_root, query):
    expected = query(spark, f"{data_root}/sf0.001").collect()
    with losing_shuffle_output(spark):
        actual = query(spark, f"{data_root}/sf0.001").collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
