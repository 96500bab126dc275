"""Collect Spark stage metrics for a block of code."""

import uuid
from collections.abc import Callable
from typing import NamedTuple


class StageMetrics(NamedTuple):
    """A stage's completed task count and its shuffle read, shuffle write and output metrics."""

    tasks: int
    rows_fetched: int
    rows_shuffled: int
    bytes_shuffled: int
    bytes_written: int


def collect_stage_metrics(spark, action: Callable[[], object]) -> list[StageMetrics]:
    """Run the action and return metrics for each stage that its jobs executed."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stage_ids = [
        stage_id
        for stage_id in sorted(stage_ids)
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks
    ]
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
            stage.shuffleWriteBytes(),
            stage.outputBytes(),
        )
        for stage in map(store.lastStageAttempt, executed_stage_ids)
    ]
