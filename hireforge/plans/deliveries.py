"""Exactly-once loading of deliveries from the landing area, across interruptions and restarts.

All progress is persisted. The ledger records each delivery's batch time before anything else is written,
bronze keeps a commit marker for each append, and silver stores this job's high-water mark with its data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, when

from hireforge.concurrency import run_for_each
from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.functions.times import timestamp_literal
from hireforge.operators.batches import filter_batches
from hireforge.plans.ingest import ingest, ingest_deliveries
from hireforge.plans.merge import merge, get_high_water_mark
from hireforge.sources.landing import Delivery, list_deliveries
from hireforge.sources.literals import create_literal_df
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import RUN_LOG, TEXT, TIME, Warehouse, columns

LEDGER = TableSpec(
    "delivery_ledger", columns(feed=TEXT, landed_at=TIME, process_date=TIME)
)

_JOB = "deliveries"
_BATCH_TIME_STEP = timedelta(microseconds=1)


@dataclass(frozen=True, order=True)
class _Batch:
    time: datetime
    paths: tuple[str, ...]

    @property
    def token(self) -> str:
        return f"delivery-{self.time:%Y%m%dT%H%M%S.%f}"


def load_deliveries(
    spark: SparkSession,
    warehouse: Warehouse,
    landing_path: str,
    on_stage: Callable[[str], None] = lambda task_name: None,
    appends_at_once: int = 8,
) -> None:
    """Ingest and merge all pending deliveries, oldest first.

    Bronze batches written by other jobs are not merged. Deliveries for unknown feeds are logged as errors
    and left in place. Feeds load concurrently, and if one fails, the others finish before the error
    is raised. `on_stage` is called with the task name after each completed stage run.
    """
    deliveries = list_deliveries(spark, landing_path)
    known_feeds = {feed.name for feed in warehouse.feeds}
    ingest_deliveries(
        spark,
        warehouse,
        [
            delivery
            for delivery in deliveries
            if delivery.feed.lower() not in known_feeds
        ],
    )
    pending_batches = _register_deliveries(
        spark,
        warehouse,
        [delivery for delivery in deliveries if delivery.feed.lower() in known_feeds],
    )

    def load_pending_batches(feed: Feed) -> None:
        _load_feed(
            spark,
            warehouse,
            feed,
            sorted(pending_batches[feed.name]),
            on_stage,
            appends_at_once,
        )

    run_for_each(
        spark,
        load_pending_batches,
        [feed for feed in warehouse.feeds if pending_batches[feed.name]],
    )


def _register_deliveries(
    spark: SparkSession, warehouse: Warehouse, deliveries: list[Delivery]
) -> dict[str, list[_Batch]]:
    """Assign a batch time to each new delivery and return the unmerged batches by feed.

    The batch time is the arrival time. If the feed already has a batch at or after that time, it is one microsecond
    after the latest batch instead, so a delivery never shares a batch time or is superseded by an existing batch.
    """
    ledger = Table(spark, warehouse.create(spark, LEDGER))
    high_water_marks = {
        feed.name: get_high_water_mark(Table(spark, warehouse.silver(feed.name)), _JOB)
        or datetime.min
        for feed in warehouse.feeds
    }
    # Completed deliveries are only relevant if they may still be in the landing area.
    min_landed_at = min(
        (delivery.landed_at for delivery in deliveries), default=datetime.max
    )
    high_water_mark = coalesce(
        *(
            when(col("feed") == name, timestamp_literal(time))
            for name, time in high_water_marks.items()
        )
    )
    ledger_df = ledger.read().filter(
        (col(BATCH_COLUMN) > high_water_mark)
        | (col("landed_at") >= timestamp_literal(min_landed_at))
    )
    batch_times = {
        (row.feed, row.landed_at): row.process_date
        for row in ledger_df.collect()
        if row.feed in high_water_marks
    }
    paths = defaultdict(tuple)
    for delivery in deliveries:
        paths[delivery.feed.lower(), delivery.landed_at] += (delivery.path,)

    new_entries, latest_times = [], {}
    for feed_name, landed_at in sorted(paths.keys() - batch_times.keys()):
        if feed_name not in latest_times:
            latest_times[feed_name] = max(
                high_water_marks[feed_name],
                _get_latest_batch_time(spark, warehouse, feed_name, batch_times),
            )
        latest_times[feed_name] = batch_times[feed_name, landed_at] = max(
            landed_at, latest_times[feed_name] + _BATCH_TIME_STEP
        )
        new_entries.append((feed_name, landed_at, latest_times[feed_name]))
    if new_entries:
        ledger.append(create_literal_df(spark, new_entries, LEDGER.schema))

    pending_batches = defaultdict(list)
    for (feed_name, landed_at), batch_time in batch_times.items():
        if batch_time > high_water_marks[feed_name]:
            pending_batches[feed_name].append(
                _Batch(batch_time, paths[feed_name, landed_at])
            )
    return pending_batches


def _get_latest_batch_time(
    spark: SparkSession,
    warehouse: Warehouse,
    feed_name: str,
    ledger_times: dict[tuple[str, datetime], datetime],
) -> datetime:
    batch_times = [
        batch_time
        for (name, _), batch_time in ledger_times.items()
        if name == feed_name
    ]
    batch_times += Table(spark, warehouse.bronze(feed_name)).partitions()
    return max(filter(None, batch_times), default=datetime.min)


def _load_feed(
    spark: SparkSession,
    warehouse: Warehouse,
    feed: Feed,
    batches: list[_Batch],
    on_stage: Callable[[str], None],
    appends_at_once: int,
) -> None:
    bronze_table = warehouse.bronze(feed.name)
    silver_table = warehouse.silver(feed.name)
    log_table = warehouse.name(RUN_LOG)
    ingest_task = f"ingest_{feed.name}"
    merge_task = f"merge_{feed.name}"

    def ingest_batch(batch: _Batch) -> None:
        idempotency_kwargs = {"batch_time": batch.time, "token": batch.token}
        ingest(
            spark,
            batch.paths,
            feed.name,
            bronze_table,
            ingest_task,
            log_table,
            feeds=[feed],
            **idempotency_kwargs,
        )
        on_stage(ingest_task)

    # The ledger already determines the batch order, so the appends can run concurrently.
    bronze = Table(spark, bronze_table)
    batches_to_ingest = [
        batch for batch in batches if not bronze.append_finished(batch.token)
    ]
    for start in range(0, len(batches_to_ingest), appends_at_once):
        run_for_each(
            spark, ingest_batch, batches_to_ingest[start : start + appends_at_once]
        )

    batches_df = filter_batches(bronze.read(), [batch.time for batch in batches])
    merge(
        spark,
        bronze_table,
        silver_table,
        feed.name,
        merge_task,
        log_table,
        batches=lambda _: batches_df,
        job=_JOB,
        feeds=[feed],
    )
    on_stage(merge_task)
