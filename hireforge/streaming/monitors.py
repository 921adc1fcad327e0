"""Streaming monitors for the data quality of incoming hires and for task failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hireforge.feeds import HIRES
from hireforge.quality.values import FAULT_COUNT_COLUMNS, compute_daily_faults
from hireforge.runlog.bursts import BURST_GAP, compute_failure_spans, merge_spans
from hireforge.runlog.runs import is_failed
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import Table, TableSpec
from hireforge.streaming.increments import (
    MicroBatch,
    StreamSource,
    deduplicate_stream,
    start,
)
from hireforge.warehouse import BIGINT, DATE, RUN_LOG, TEXT, TIME, columns

DAILY_FAULTS = TableSpec(
    "daily_hire_faults",
    columns(ingest_day=DATE, **dict.fromkeys(FAULT_COUNT_COLUMNS, BIGINT)),
)
FAILURE_BURSTS = TableSpec(
    "failure_bursts",
    columns(task_name=TEXT, first_failure=TIME, last_failure=TIME, failures=BIGINT),
)
FAILURE_ALERTS = TableSpec("failure_alerts", FAILURE_BURSTS.schema)


def count_daily_faults(
    spark: SparkSession,
    source: StreamSource,
    departments: DataFrame,
    jobs: DataFrame,
    counts_table: str,
) -> StreamingQuery:
    """Stream bronze hires and add each micro-batch's fault counts to the stored totals per ingest day."""
    counts = Table(spark, counts_table)

    def update_counts(micro_batch: MicroBatch) -> None:
        faults_df = compute_daily_faults(micro_batch.rows, departments, jobs)
        sums = [F.sum(name).alias(name) for name in FAULT_COUNT_COLUMNS]
        micro_batch.replace_once(
            counts,
            lambda existing_df: existing_df.unionByName(faults_df)
            .groupBy("ingest_day")
            .agg(*sums),
        )

    return start(source.table_rows(spark, HIRES.bronze_schema), source, update_counts)


def alert_on_failure_bursts(
    spark: SparkSession,
    source: StreamSource,
    bursts_table: str,
    alerts_table: str,
    gap: timedelta = BURST_GAP,
    min_failures: int = 3,
) -> StreamingQuery:
    """Stream the run log and maintain one alert per burst of at least `min_failures` failures of a task.

    `bursts_table` also stores bursts below the threshold, because a late row may extend one or merge two.
    A session window would require a watermark, which drops late rows.
    """
    bursts = Table(spark, bursts_table)
    alerts = Table(spark, alerts_table)

    def update_alerts(micro_batch: MicroBatch) -> None:
        with ScratchFolder(spark) as scratch:
            spans_df = scratch.materialize(compute_failure_spans(micro_batch.rows, gap))
            if not spans_df.isEmpty():
                micro_batch.replace_once(
                    bursts,
                    lambda existing_df: merge_spans(
                        existing_df.unionByName(spans_df), gap
                    ),
                )
                alerts.replace(bursts.read().filter(col("failures") >= min_failures))

    failures_df = source.table_rows(spark, RUN_LOG.schema).filter(is_failed())
    return start(
        deduplicate_stream(failures_df, failures_df.columns),
        source,
        update_alerts,
        "update",
    )
