"""Helpers for reading Spark execution metrics."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_plan_row_counts(executed_df: DataFrame) -> list[tuple[str, int]]:
    """Return (name, output rows) per plan node. The DataFrame must have been collected without AQE."""

    def collect_counts(node) -> list[tuple[str, int]]:
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        node_counts = (
            [(node.nodeName(), metric.get().value())] if metric.isDefined() else []
        )
        return node_counts + [
            entry
            for n in range(children.size())
            for entry in collect_counts(children.apply(n))
        ]

    return collect_counts(executed_df._jdf.queryExecution().executedPlan())


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Return the total shuffle rows and bytes written by all jobs that ``action`` triggers."""
    stages = _collect_stage_metrics(spark, action)
    row_count = sum(stage.shuffleWriteRecords() for stage in stages)
    return row_count, sum(stage.shuffleWriteBytes() for stage in stages)


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read from files by all jobs that ``action`` triggers. A cached batch counts as one row."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store early, so ignore any that are missing.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return list(map(status_store.lastStageAttempt, stage_ids))
