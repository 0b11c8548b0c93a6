"""Helpers for measuring input, shuffle and result sizes from Spark stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    result_bytes: int = 0
    # Highest per-stage mean of shuffle records read per task, among stages that sort or aggregate.
    rows_held_by_a_task: float = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield aggregate metrics for the Spark jobs run in the block. The metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
            metrics.result_bytes += stage.resultSize()
            if stage.peakExecutionMemory():
                metrics.rows_held_by_a_task = max(
                    metrics.rows_held_by_a_task,
                    stage.shuffleReadRecords() / stage.numTasks(),
                )
    assert metrics.rows_read, "No work was recorded."
