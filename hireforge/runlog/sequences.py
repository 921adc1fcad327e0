"""Sequence analysis of each task's runs. Tasks that dominate the log are processed in blocks to handle skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    get,
    lit,
    size,
    sort_array,
    when,
)

from hireforge.functions.once import evaluate_once
from hireforge.functions.times import seconds_between
from hireforge.operators.groups import (
    GroupWindow,
    min_after,
    apply_per_group,
    sum_before,
)
from hireforge.runlog.runs import TASK, is_failed

_TIME_COLUMNS = ["start_date", "end_date"]
_RUN_KEY = [TASK, *_TIME_COLUMNS]


def find_failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find each task's streaks of consecutive failures and the end time of the next successful run."""
    return apply_per_group(run_log, [TASK], _compute_streaks)


def find_overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Find runs that overlap another run of the same task.

    A sweep line avoids a self-join. A run overlaps those that started before it ended, minus those that had
    ended when it started. Both are running counts over the start and end events in time order.
    """
    return apply_per_group(
        run_log.filter(col("end_date") > col("start_date")).select(_RUN_KEY),
        [TASK],
        _compute_overlaps,
    )


def find_volume_anomalies(
    run_log: DataFrame, history: int = 8, factor: int = 3
) -> DataFrame:
    """Find successful runs that read over `factor` times more or fewer rows than the median of the previous `history` successes."""
    if history < 1:
        raise ValueError(f"history must be at least 1, got {history}")

    def with_recent_counts(runs: DataFrame, window: GroupWindow) -> DataFrame:
        return window.values_before(
            runs.distinct(),
            [*_TIME_COLUMNS, "source_count"],
            "source_count",
            history,
            "recent",
        )

    with_history = apply_per_group(
        run_log.filter(~is_failed()).select(*_RUN_KEY, "source_count"),
        [TASK],
        with_recent_counts,
    )

    # Use decimals and double both sides to keep the comparison exact for counts of any size.
    sorted_counts = sort_array("recent")
    decimal_type = "decimal(19,0)"
    middle_sum = get(sorted_counts, (history - 1) // 2).cast(decimal_type) + get(
        sorted_counts, history // 2
    )
    with_baseline = with_history.filter(size("recent") == history).withColumn(
        "twice_usual", evaluate_once(middle_sum)
    )
    twice_median = col("twice_usual")
    twice_count = col("source_count").cast(decimal_type) * 2
    direction = when(twice_count > twice_median * factor, "high").when(
        twice_count * factor < twice_median, "low"
    )
    return with_baseline.select(
        *_RUN_KEY,
        "source_count",
        (twice_median.cast("double") / 2).alias("usual_count"),
        direction.alias("direction"),
    ).dropna(subset="direction")


def _compute_streaks(run_log: DataFrame, window: GroupWindow) -> DataFrame:
    succeeded = col("succeeded")
    runs = run_log.distinct().select(*_RUN_KEY, (~is_failed()).alias("succeeded"))

    # Gaps and islands: a streak and the success that ends it have the same number of preceding successes.
    streaks = (
        window.running(
            runs,
            [*_TIME_COLUMNS, "succeeded"],
            successes_before=sum_before(succeeded.cast("int")),
        )
        .groupBy(TASK, "successes_before")
        .agg(
            count_if(~succeeded).alias("failures"),
            F.min(when(~succeeded, col("start_date"))).alias("began_at"),
            F.min(when(succeeded, col("end_date"))).alias("recovered_at"),
        )
        .filter(col("failures") > 0)
    )
    return window.running(
        streaks, ["successes_before"], earlier=sum_before(lit(1))
    ).select(
        TASK,
        (col("earlier") + 1).cast("int").alias("streak_no"),
        "failures",
        "began_at",
        "recovered_at",
        seconds_between("began_at", "recovered_at").alias("outage_seconds"),
    )


def _compute_overlaps(spans: DataFrame, window: GroupWindow) -> DataFrame:
    is_start = col("is_start")
    endpoints = create_map(lit(True), col("start_date"), lit(False), col("end_date"))
    events = spans.distinct().select(
        *_RUN_KEY, explode(endpoints).alias("is_start", "at")
    )

    # End events sort before start events on ties, so back-to-back runs do not overlap.
    running_counts = window.running(
        events,
        ["at", "is_start", *_TIME_COLUMNS],
        started=sum_before(is_start.cast("int")),
        ended=sum_before((~is_start).cast("int")),
        next_start=min_after(when(is_start, col("at"))),
    )
    first_overlap_at = when(col("started") > col("ended"), col("at")).otherwise(
        col("next_start")
    )
    return (
        running_counts.groupBy(_RUN_KEY)
        .agg(
            (F.sum(when(is_start, -col("ended")).otherwise(col("started"))) - 1).alias(
                "overlapping_runs"
            ),
            F.min(when(is_start, first_overlap_at)).alias("first_overlap_at"),
        )
        .filter(col("overlapping_runs") > 0)
    )
