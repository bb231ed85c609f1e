"""Measure the bytes that Spark jobs shuffle and collect to the driver."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TransferStats:
    shuffled: int = 0
    collected: int = 0


@contextmanager
def measured_traffic(spark: SparkSession) -> Iterator[TransferStats]:
    """Measure shuffle write and result bytes for all jobs in the `with` block. The stats are populated on exit."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    stats = TransferStats()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stats
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark retains at most 1,000 stages. It evicts skipped stages (which transfer no data) first, then the oldest.
    assert len(stage_ids) < 800
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = context._jsc.sc().statusStore().lastStageAttempt(stage_id)
        stats.shuffled += stage.shuffleWriteBytes()
        stats.collected += stage.resultSize()
