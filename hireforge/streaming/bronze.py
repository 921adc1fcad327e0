"""Streaming ingestion of raw records into append-only tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.plans.audit import Step, audited
from hireforge.sources.landing import require_no_hidden_files, stream_records
from hireforge.sources.tables import Table, TableSpec
from hireforge.streaming.increments import (
    MicroBatch,
    StreamSource,
    deduplicate_stream,
    start,
)
from hireforge.warehouse import TEXT, TIME


def streaming_bronze_spec(feed: Feed) -> TableSpec:
    """Return the spec for a bronze table that also records each row's source file name."""
    schema = feed.file_schema.add("file_name", TEXT).add(BATCH_COLUMN, TIME)
    return TableSpec(f"streamed_bronze_{feed.name}", schema, BATCH_COLUMN)


def distinct_records_spec(feed: Feed) -> TableSpec:
    """Return the spec for the table of a feed's deduplicated raw records."""
    return TableSpec(f"distinct_{feed.name}", feed.bronze_schema)


def ingest_landing_files(
    spark: SparkSession,
    source: StreamSource,
    feed: Feed,
    bronze_table: str,
    task_name: str,
    log_table: str,
) -> StreamingQuery:
    """Ingest each file in a feed's landing directory exactly once, tagged with its delivery's arrival time."""
    target = Table(spark, bronze_table)

    def append_batch(batch: MicroBatch) -> None:
        with audited(spark, task_name, log_table, Step.READ_SOURCE) as run:
            require_no_hidden_files(spark, source.folder)
            run.source_count = run.target_count = target.append_once(
                batch.rows, batch.token
            )

    records_df = stream_records(spark, source.folder, feed, **source.reader_options)
    return start(
        records_df.withColumnRenamed("landed_at", BATCH_COLUMN), source, append_batch
    )


def append_distinct_records(
    spark: SparkSession, source: StreamSource, feed: Feed, records_table: str
) -> StreamingQuery:
    """Stream from a bronze table and append each distinct raw record once, however late its duplicates arrive."""
    target = Table(spark, records_table)

    def append_batch(batch: MicroBatch) -> None:
        if target.append_began(batch.token):
            # The rows are already stored, but the micro-batch must still be evaluated to update the state store.
            batch.rows.write.format("noop").mode("append").save()
        target.append_once(batch.rows, batch.token)

    bronze_df = source.table_rows(spark, feed.bronze_schema)
    return start(
        deduplicate_stream(
            bronze_df, list(feed.columns), F.min(BATCH_COLUMN).alias(BATCH_COLUMN)
        ),
        source,
        append_batch,
        "update",
    )
