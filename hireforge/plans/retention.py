"""Bronze retention: limit table growth while keeping every record needed to rebuild silver."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    when,
)

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.functions.times import timestamp_literal
from hireforge.operators.batches import cluster_by_batch, filter_batches
from hireforge.operators.conform import typed_value
from hireforge.operators.joins import lookup_join
from hireforge.sources.rewrites import finish_rewrite, rewrite
from hireforge.sources.scratch import ScratchFolder, materialize
from hireforge.sources.tables import Table

RETENTION = timedelta(days=365)


def purge_superseded(
    spark: SparkSession, feed: Feed, bronze_table: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Delete rows from expired batches if their key also appears in a later batch.

    A batch expires when it is more than `retention` older than the latest batch. Only affected batches are
    rewritten, and rebuilding silver from bronze gives the same result. Safe to rerun after an interruption.
    Returns one row per batch with rows_before, rows_purged and rows_kept (counted in the table after the purge).
    """
    if retention < timedelta(0):
        raise ValueError(f"retention must not be negative, got {retention}")
    bronze = Table(spark, bronze_table)
    finish_rewrite(bronze)
    bronze_df = bronze.read()
    batch_times = bronze.partitions()
    counts_before_df = materialize(
        bronze_df.groupBy(BATCH_COLUMN).agg(count("*").alias("rows_before"))
    )
    expired_batches = [
        batch_time
        for batch_time in batch_times
        if batch_times[-1] - batch_time > retention
    ]

    if expired_batches:
        with ScratchFolder(spark) as scratch:
            typed_keys = {
                f"_{key}": typed_value(feed.silver_schema[key]) for key in feed.keys
            }
            keyed_df = bronze_df.withColumns(typed_keys)
            superseded_df = scratch.materialize(
                _find_superseded_records(
                    keyed_df, list(typed_keys), expired_batches[-1]
                )
            )
            affected_batches = [
                row[BATCH_COLUMN]
                for row in superseded_df.select(BATCH_COLUMN).distinct().collect()
            ]
            retained_df = lookup_join(
                filter_batches(keyed_df, affected_batches),
                superseded_df,
                [*typed_keys, BATCH_COLUMN],
                "left_anti",
            )
            rewrite(
                bronze,
                cluster_by_batch(retained_df.drop(*typed_keys)),
                affected_batches,
            )

    counts_after_df = bronze.read().groupBy(BATCH_COLUMN).count()
    retained_count = coalesce("count", lit(0))
    return counts_before_df.join(counts_after_df, BATCH_COLUMN, "left").select(
        BATCH_COLUMN,
        "rows_before",
        (col("rows_before") - retained_count).alias("rows_purged"),
        retained_count.alias("rows_kept"),
    )


def _find_superseded_records(
    keyed_df: DataFrame, keys: list[str], last_expired_batch: datetime
) -> DataFrame:
    """Return the (key, expired batch) pairs whose key also appears in a later batch."""
    expired_batch = when(
        col(BATCH_COLUMN) <= timestamp_literal(last_expired_batch), col(BATCH_COLUMN)
    )
    # collect_set holds at most one entry per batch, regardless of the key's row count.
    batches_per_key_df = (
        keyed_df.dropna(subset=keys)
        .groupBy(keys)
        .agg(collect_set(expired_batch).alias("old"), F.max(BATCH_COLUMN).alias("last"))
    )
    return batches_per_key_df.select(
        *keys, explode(array_remove("old", col("last"))).alias(BATCH_COLUMN)
    )
