"""Run log summaries. Identical log rows are treated as duplicate writes of a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    to_date,
    trim,
    trunc,
    when,
)

from hireforge.operators.groups import (
    GroupWindow,
    apply_per_group,
    sum_after,
    sum_before,
)
from hireforge.runlog.runs import TASK, duration_seconds, is_failed


def compute_monthly_health(run_log: DataFrame) -> DataFrame:
    """Count runs and failures per task and month, with row totals and exact median duration for successful runs.

    The median uses cumulative counts to avoid collecting each group's durations. A duration is a middle value
    if neither the shorter nor the longer runs make up more than half.
    """
    return apply_per_group(
        run_log.withColumn("month", trunc(to_date("start_date"), "month")),
        [TASK, "month"],
        _aggregate_health_metrics,
    )


def summarize_errors_by_step(run_log: DataFrame) -> DataFrame:
    """Group failures by step and error message, with each number in the message masked as '#'."""
    first_line = regexp_extract("error_msg", r"\A[^\r\n]*+", 0)
    parts = col("parts")
    pattern = regexp_replace(coalesce(get(parts, 1), lit("")), "[0-9]+", "#")
    return (
        run_log.filter(is_failed())
        .distinct()
        .withColumn("parts", split(first_line, ":", 2))
        .groupBy(trim(parts[0]).alias("error_step"), trim(pattern).alias("pattern"))
        .agg(
            count("*").alias("failures"),
            count_distinct(TASK).alias("tasks"),
            F.min("start_date").alias("first_seen"),
            F.max("start_date").alias("last_seen"),
        )
    )


def _aggregate_health_metrics(run_log: DataFrame, window: GroupWindow) -> DataFrame:
    succeeded = ~is_failed()
    aggregates = {
        "runs": count("*"),
        "failures": count_if(is_failed()),
        "rows_read": F.sum(when(succeeded, col("source_count")).otherwise(0)),
        "rows_written": F.sum(when(succeeded, col("target_count")).otherwise(0)),
    }
    by_duration = (
        run_log.distinct()
        .groupBy(
            *window.keys,
            when(succeeded & (duration_seconds() >= 0), duration_seconds()).alias(
                "seconds"
            ),
        )
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    timed_run_count = when(isnotnull("seconds"), col("runs")).otherwise(0)
    ranked = window.running(
        by_duration,
        ["seconds"],
        shorter=sum_before(timed_run_count),
        longer=sum_after(timed_run_count),
    )
    middle_duration = when(
        F.abs(col("shorter") - col("longer")) <= timed_run_count, col("seconds")
    )
    return ranked.groupBy(*window.keys).agg(
        *(F.sum(name).alias(name) for name in aggregates),
        avg(middle_duration).alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
