"""Shared streaming utilities for reading append-only tables and processing them in micro-batches.

After a restart, Spark replays the last micro-batch with the same idempotency token. Handlers store
that token with their writes, so each micro-batch is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hireforge.sources.tables import Table

_LAST_MICRO_BATCH = "last_increment"

# These streams have no watermark, so their state is unbounded and must be kept off-heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSource:
    """A stream's input directory and its checkpoint location on shared storage.

    If `every` sets a trigger interval, such as '10 minutes', the stream runs until stopped. Otherwise it
    processes the available data and terminates. `max_files` limits the number of files per micro-batch.
    """

    folder: str
    checkpoint: str
    every: str | None = None
    max_files: int | None = None

    @property
    def reader_options(self) -> dict[str, int]:
        return {"maxFilesPerTrigger": self.max_files} if self.max_files else {}

    def table_rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the append-only Parquet table in `folder` as a stream with the given schema."""
        return (
            spark.readStream.schema(schema)
            .options(**self.reader_options)
            .parquet(self.folder)
        )


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    token: str

    @property
    def mark(self) -> dict[str, str]:
        """The progress marker to store with a table that this micro-batch overwrites."""
        return {_LAST_MICRO_BATCH: self.token}

    def has_replaced(self, table: Table) -> bool:
        return table.progress.get(_LAST_MICRO_BATCH) == self.token

    def replace_once(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the table with `transform` applied to its rows, unless this micro-batch already did so."""
        existing_df = table.read()
        if not self.has_replaced(table):
            table.replace(transform(existing_df), self.mark)


def start(
    df: DataFrame,
    source: StreamSource,
    handler: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `handler` for each micro-batch of `df`."""
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(MicroBatch(batch_df, f"stream-{query_id}-{batch_id}"))

    trigger = (
        {"processingTime": source.every} if source.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _session_defaults(spark, _ROCKSDB_STATE_STORE_SETTINGS):
        return writer.option("checkpointLocation", source.checkpoint).start()


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. Requires the update output mode.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation reduces them before
    the shuffle. A row is new if all its occurrences so far have the same micro-batch timestamp.
    """
    timestamped_df = df.withColumn("_increment_time", current_timestamp())
    is_new = F.min("_increment_time") == F.max("_increment_time")
    return (
        timestamped_df.groupBy(*keys)
        .agg(is_new.alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A stream retains the settings it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
