"""Merge status reporting for bronze batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, regexp_replace, when

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.operators.combine import union_feed_reports
from hireforge.operators.conform import cast_bronze_batches
from hireforge.operators.groups import GroupWindow, min_after, apply_per_group
from hireforge.plans.audit import SUCCESS


def get_merge_status(bronze: Mapping[Feed, DataFrame], run_log: DataFrame) -> DataFrame:
    """Classify each bronze batch as 'merged', 'skipped' or 'pending'.

    A batch is 'merged' if it was the latest when a successful merge started, 'skipped' if a newer batch arrived
    before that merge, and 'pending' if no successful merge has run since it arrived.

    `last_seen_ids` counts the keys whose latest version is in the batch. Silver is missing those versions if the
    batch was skipped.
    """
    batches = union_feed_reports(
        bronze, lambda feed: _get_batch_sizes(bronze[feed], feed)
    )
    is_merge_task = col("task_name").isin([f"merge_{feed.name}" for feed in bronze])
    merges = run_log.filter(is_merge_task & (col("status") == SUCCESS)).select(
        regexp_replace("task_name", "^merge_", "").alias("feed"),
        col("start_date").alias("at"),
    )
    timeline = batches.withColumnRenamed(BATCH_COLUMN, "at").unionByName(
        merges, allowMissingColumns=True
    )
    is_merge = col("is_merge")
    event_time = col("at")

    def add_next_event_times(events: DataFrame, window: GroupWindow) -> DataFrame:
        next_event_times = {
            "next_merge": min_after(when(is_merge, event_time)),
            "next_batch": min_after(when(~is_merge, event_time)),
        }
        return window.running(
            events.withColumn("is_merge", isnull("row_count")),
            ["at", "is_merge"],
            **next_event_times,
        )

    # Each batch is a single row here, so only the merge runs can make a feed's timeline large.
    with_next_events = apply_per_group(
        timeline, ["feed"], add_next_event_times, sized_by=merges
    )

    next_merge = col("next_merge")
    merged_at = when(
        isnull("next_batch") | (next_merge < col("next_batch")), next_merge
    )
    state = (
        when(merged_at.isNotNull(), "merged")
        .when(next_merge.isNotNull(), "skipped")
        .otherwise("pending")
    )
    return with_next_events.filter(~is_merge).select(
        "feed",
        event_time.alias(BATCH_COLUMN),
        state.alias("state"),
        merged_at.alias("merged_at"),
        "row_count",
        "last_seen_ids",
    )


def _get_batch_sizes(bronze: DataFrame, feed: Feed) -> DataFrame:
    keys = list(feed.keys)
    latest_batch_per_key = (
        cast_bronze_batches(bronze, feed)
        .dropna(subset=keys)
        .groupBy(keys)
        .agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    )
    rows_and_keys = bronze.select(BATCH_COLUMN, lit(True).alias("is_row")).unionByName(
        latest_batch_per_key.select(BATCH_COLUMN, lit(False).alias("is_row"))
    )
    return rows_and_keys.groupBy(BATCH_COLUMN).agg(
        count_if("is_row").alias("row_count"),
        count_if(~col("is_row")).alias("last_seen_ids"),
    )
