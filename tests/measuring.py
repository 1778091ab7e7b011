"""Collect execution metrics for a block of code from Spark's status store."""

from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    plans: list = field(default_factory=list)


@contextmanager
def measured(spark):
    """Yield an `ExecutionMetrics` that is populated on exit and covers jobs from all threads."""
    metrics = ExecutionMetrics()
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    app_store = jvm_context.statusStore()
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query():
        """Run a trivial query and return its job, stage and SQL execution IDs."""
        job_group = uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        (job_id,) = tracker.getJobIdsForGroup(job_group)
        execution_id = sql_store.executionsList().last().executionId()
        return job_id, tracker.getJobInfo(job_id).stageIds[0], execution_id

    start_ids = run_marker_query()
    yield metrics
    job_ids, stage_ids, execution_ids = (
        range(start + 1, end) for start, end in zip(start_ids, run_marker_query())
    )
    metrics.jobs = len(job_ids)
    # Skipped stages are quickly evicted from the status store, so some IDs may be missing.
    for stage in map(
        app_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
    metrics.plans = [
        sql_store.execution(n).get().physicalPlanDescription() for n in execution_ids
    ]
