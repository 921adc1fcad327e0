"""Add batch timestamps and filter bronze tables by batch."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hireforge.feeds import BATCH_COLUMN
from hireforge.functions.times import timestamp_literal


def with_batch_time(df: DataFrame, batch_time: datetime) -> DataFrame:
    """Add the batch timestamp to every row. It is a literal, so task retries produce the same value."""
    return df.withColumn(BATCH_COLUMN, timestamp_literal(batch_time))


def filter_latest_batch(bronze: DataFrame) -> DataFrame:
    """Return the rows in the latest batch. The scalar subquery allows partition pruning."""
    return bronze.filter(col(BATCH_COLUMN) == bronze.agg(F.max(BATCH_COLUMN)).scalar())


def filter_batches(bronze: DataFrame, batch_times: Iterable[datetime]) -> DataFrame:
    """Return the rows in the given batches."""
    return bronze.filter(
        col(BATCH_COLUMN).isin(
            [timestamp_literal(batch_time) for batch_time in batch_times]
        )
    )


def exclude_batches(bronze: DataFrame, batch_times: Iterable[datetime]) -> DataFrame:
    """Filter out the rows in the given batches."""
    return bronze.filter(
        ~col(BATCH_COLUMN).isin(
            [timestamp_literal(batch_time) for batch_time in batch_times]
        )
    )


def filter_batches_after(bronze: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows with a batch timestamp after `watermark`, or all rows if it is None."""
    return (
        bronze
        if watermark is None
        else bronze.filter(col(BATCH_COLUMN) > timestamp_literal(watermark))
    )


def filter_batches_before(bronze: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows with a batch timestamp before `cutoff`."""
    return bronze.filter(col(BATCH_COLUMN) < timestamp_literal(cutoff))


def cluster_by_batch(df: DataFrame) -> DataFrame:
    """Rebalance by batch before writing, to produce few files per batch while splitting large batches across tasks."""
    return df.hint("rebalance", BATCH_COLUMN)
