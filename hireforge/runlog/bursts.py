"""Sessionize each task's failures into bursts, using a maximum gap between consecutive failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from hireforge.runlog.runs import TASK

BURST_GAP = timedelta(minutes=30)


def compute_failure_spans(failures: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Count failed runs per task in tumbling windows of length `gap`. Failures in one window always share a burst."""
    time_window = window(
        "end_date", f"{gap // timedelta(microseconds=1)} microseconds"
    ).alias("slot")
    spans = failures.groupBy(TASK, time_window).agg(
        F.min("end_date").alias("first_failure"),
        F.max("end_date").alias("last_failure"),
        count("*").alias("failures"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Merge each task's spans, or previously computed bursts, that are at most `gap` apart.

    A task has about one span per tumbling window, so partition size is bounded by the time range, not the log size.
    """
    task_window = Window.partitionBy(TASK).orderBy("first_failure", "last_failure")
    burst_cutoff = F.max("last_failure").over(
        task_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    return (
        spans.withColumn("after_pause", col("first_failure") > burst_cutoff)
        .withColumn("burst", count_if("after_pause").over(task_window))
        .groupBy(TASK, "burst")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
        )
        .drop("burst")
    )
