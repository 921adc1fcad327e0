"""Ingest stage: load CSV files into bronze as strings, one timestamped batch per run."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import SparkSession

from hireforge.concurrency import run_for_each
from hireforge.feeds import FEEDS, Feed, UnknownFeedError, find_feed
from hireforge.functions.times import warehouse_now
from hireforge.operators.batches import with_batch_time
from hireforge.plans.audit import Step, audited
from hireforge.sources.landing import Delivery, read_records
from hireforge.sources.tables import Table
from hireforge.warehouse import RUN_LOG, Warehouse


def ingest(
    spark: SparkSession,
    source_path: str | Sequence[str],
    feed_name: str,
    bronze_table: str,
    task_name: str,
    log_table: str,
    *,
    batch_time: datetime | None = None,
    token: str | None = None,
    feeds: Iterable[Feed] = FEEDS,
) -> int:
    """Append the records under `source_path` to bronze, log the run, and return the record count.

    The batch timestamp is `batch_time`, defaulting to the current time. The files are read once, with no
    shuffle. A rerun appends duplicates unless both runs pass the same idempotency `token`.
    """
    with audited(spark, task_name, log_table, Step.FIND_SCHEMA) as run:
        feed = find_feed(feed_name, feeds)

        run.step = Step.READ_SOURCE
        bronze = Table(spark, bronze_table)
        if token and bronze.append_began(token):
            appended_count = bronze.finish_append(token)
        else:
            batch_df = with_batch_time(
                read_records(spark, source_path, feed), batch_time or warehouse_now()
            )
            appended_count = (
                bronze.append_once(batch_df, token)
                if token
                else bronze.append(batch_df)
            )
        run.source_count = run.target_count = appended_count
    return appended_count


def ingest_deliveries(
    spark: SparkSession, warehouse: Warehouse, deliveries: Iterable[Delivery]
) -> None:
    """Ingest each delivery in its own run, using its arrival time as the batch timestamp.

    Different batches are ingested concurrently. An unknown feed fails only its own run.
    """
    paths_by_batch = defaultdict(list)
    for delivery in deliveries:
        paths_by_batch[delivery.feed.lower(), delivery.landed_at].append(delivery.path)

    def ingest_batch(batch_key: tuple[str, datetime]) -> None:
        feed_name, landed_at = batch_key
        bronze_table = warehouse.bronze(feed_name)
        task_name = f"ingest_{feed_name}"
        log_table = warehouse.name(RUN_LOG)
        for path in paths_by_batch[batch_key]:
            with suppress(UnknownFeedError):
                ingest(
                    spark,
                    path,
                    feed_name,
                    bronze_table,
                    task_name,
                    log_table,
                    batch_time=landed_at,
                    feeds=warehouse.feeds,
                )

    run_for_each(spark, ingest_batch, paths_by_batch)
