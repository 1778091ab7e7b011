"""Backfill a streaming job by replaying stored feeds."""

from __future__ import annotations

import json
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, lit, percentile_approx

from loanlens.operators.joins import union_by_name
from loanlens.sources.feeds import Feeds
from loanlens.storage.files import Folder
from loanlens.streaming.job import StreamingJob, read_feed_stream

NUM_DELIVERIES = 3


def _plan_delivery_bounds(
    landing: Folder, tables: list[DataFrame], num_deliveries: int
) -> list[str]:
    """Return each delivery's upper arrival-time bound as a string, preserving any saved bounds."""
    arrival_times = union_by_name(table.select("received_at") for table in tables)
    quantiles = [i / num_deliveries for i in range(num_deliveries)]
    bounds_expr = array_append(
        percentile_approx("received_at", quantiles, 100), F.max("received_at")
    )
    bounds = (arrival_times.agg(bounds_expr.cast("array<string>")).first()[0] or [])[
        1:
    ] or [str(datetime.min)]
    plan_files = landing.names("_plans")
    if plan_files:
        saved_bounds = json.loads(landing.read_text(f"_plans/{plan_files[-1]}"))
        if bounds[-1] <= saved_bounds[-1]:
            return saved_bounds
        bounds = [*saved_bounds, bounds[-1]]
    landing.create_text(f"_plans/{len(plan_files) + 1:06d}.json", json.dumps(bounds))
    return bounds


def run_available(job: StreamingJob, landing_path: str, **options: str) -> None:
    """Run `job` on the files in `<landing_path>/<feed>`, blocking until all are processed."""
    streams = [
        read_feed_stream(job.spark, f, f"{landing_path}/{f}", **options)
        for f in job.feeds
    ]
    queries = job.start(*streams)
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    job: StreamingJob, feeds: Feeds, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Replay all stored rows through a job in arrival order, and return its result.

    The rows are written to the landing directory in `num_deliveries` deliveries. The job runs once
    per delivery, resuming from its checkpoint each time, as it would on a schedule. Afterwards it
    can continue with live files in the same landing directory.

    Delivery bounds are persisted and each delivery lands atomically, so an interrupted replay is
    safe to retry. Rows that arrived after the last planned delivery form one additional delivery.
    """
    landing = Folder(job.spark, f"{job.folder}/landing")
    tables = {name: feeds[name] for name in job.feeds}
    bounds = _plan_delivery_bounds(landing, list(tables.values()), num_deliveries)
    arrived_by = [
        col("received_at") <= lit(bound).cast("timestamp_ntz") for bound in bounds
    ]
    intervals = zip([lit(False), *arrived_by], arrived_by)
    for delivery_id, (arrived_by_start, arrived_by_end) in enumerate(
        intervals, start=1
    ):
        for name, table in tables.items():
            staging_dir = f"_drafts/{uuid4().hex}"
            delivery_dir = f"{name}/delivery-{delivery_id:04d}"
            if not landing.has(delivery_dir):
                table.filter(arrived_by_end & ~arrived_by_start).write.parquet(
                    landing.child(staging_dir)
                )
                landing.make(name)
                landing.move(staging_dir, delivery_dir)
        run_available(job, landing.path)
    return job.result()
