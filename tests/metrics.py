"""Helpers for collecting Spark stage metrics in tests."""

import uuid


def rows_read(spark, job):
    """Run ``job`` and return each stage's input record count. A cached batch counts as one record."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    scala_context = sc._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    return [
        scala_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]
