"""Test helper for measuring the shuffle and result sizes of Spark jobs."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def traffic(spark):
    """Measure the enclosed jobs' shuffle write bytes (``shuffled``) and task result bytes (``to_driver``)."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    byte_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield byte_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if (stage_info := tracker.getStageInfo(stage)) and stage_info.numCompletedTasks:
            metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            byte_counts.update(
                shuffled=metrics.shuffleWriteBytes(), to_driver=metrics.resultSize()
            )
