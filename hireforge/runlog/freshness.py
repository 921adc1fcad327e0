"""Bronze-to-gold delivery latency, derived from the run log.

Tasks are named `ingest_<feed>`, `merge_<feed>` and `load_gold`. Sites that share the log prefix their
task names with `<site>.`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from hireforge.functions.times import seconds_between
from hireforge.operators.groups import GroupWindow, min_after, apply_per_group
from hireforge.plans.audit import SUCCESS
from hireforge.runlog.runs import TASK
from hireforge.sources.scratch import materialize

_INGEST = "ingest"
_MERGE = "merge"
_GOLD = "load_gold"


def compute_delivery_lags(run_log: DataFrame) -> DataFrame:
    """Report whether and when each successful ingest reached silver and gold.

    A merge processes only the latest batch, so a delivery is 'merged' by the first successful merge that starts after its
    ingest ends and before the feed's next ingest starts. It is 'skipped' if the first merge started later than that, and
    'pending' if no merge has followed. `merged_at` is that merge's end time, `published_at` is the earliest end time of the
    site's gold loads that started after it, and `lag_seconds` is the time from the end of the ingest to `published_at`.
    """
    runs = materialize(_filter_stage_runs(run_log))
    merged = materialize(
        apply_per_group(
            runs.filter(col("stage") != _GOLD),
            ["site", "feed"],
            _match_deliveries_to_merges,
        )
    )
    published = _with_first_end_after(
        merged,
        "merged_at",
        runs.filter(col("stage") == _GOLD),
        ["site"],
        "published_at",
    )
    return published.withColumn(
        "lag_seconds", seconds_between("ingested_at", "published_at")
    )


def _match_deliveries_to_merges(runs: DataFrame, window: GroupWindow) -> DataFrame:
    """Match each ingest to the next merge, ordering ingests by end and merges by start. Ingests sort first on ties."""
    is_merge = col("stage") == _MERGE
    event_time = when(is_merge, col("start_date")).otherwise(col("end_date"))
    other_endpoint = when(is_merge, col("end_date")).otherwise(col("start_date"))
    events = runs.groupBy("site", "feed", event_time.alias("at"), "stage").agg(
        F.min(other_endpoint).alias("other_end")
    )

    event = struct("at", "other_end")
    next_events = {
        "merge": min_after(when(is_merge, event)),
        "ingest": min_after(when(~is_merge, event)),
    }
    precedes_next_ingest = isnull("ingest") | (
        col("merge.at") < col("ingest.other_end")
    )
    state = (
        when(isnull("merge"), "pending")
        .when(precedes_next_ingest, "merged")
        .otherwise("skipped")
    )
    merged_at = when(precedes_next_ingest, col("merge.other_end")).alias("merged_at")
    deliveries = window.running(events, ["at", "stage"], **next_events).filter(
        ~is_merge
    )
    return deliveries.select(
        "site", "feed", col("at").alias("ingested_at"), state.alias("state"), merged_at
    )


def _filter_stage_runs(run_log: DataFrame) -> DataFrame:
    unqualified_name = substring_index(TASK, ".", -1)
    stage = when(unqualified_name == _GOLD, _GOLD).otherwise(
        substring_index(unqualified_name, "_", 1)
    )
    runs = run_log.filter(col("status") == SUCCESS).select(
        left(TASK, length(TASK) - length(unqualified_name) - 1).alias("site"),
        stage.alias("stage"),
        substr(unqualified_name, length(stage) + 2).alias("feed"),
        "start_date",
        "end_date",
    )
    return runs.filter(
        col("stage").isin(_INGEST, _MERGE, _GOLD)
        & (col("end_date") >= col("start_date"))
    )


def _with_first_end_after(
    df: DataFrame,
    time_column: str,
    runs: DataFrame,
    keys: list[str],
    output_column: str,
) -> DataFrame:
    """Add to each distinct row the earliest end of the `runs` that match on `keys` and start at or after `time_column`.

    The inputs are unioned into one timeline to avoid a range join. Rows of `df` sort before runs on ties.
    """
    timeline = df.withColumns(
        {"at": col(time_column), "is_run": lit(False)}
    ).unionByName(
        runs.select(
            *keys, col("start_date").alias("at"), lit(True).alias("is_run"), "end_date"
        ),
        allowMissingColumns=True,
    )

    def with_first_end(events: DataFrame, window: GroupWindow) -> DataFrame:
        return window.running(
            events.distinct(), ["at", "is_run"], first_end=min_after(col("end_date"))
        )

    first_end = when(isnotnull(time_column), col("first_end")).alias(output_column)
    return (
        apply_per_group(timeline, keys, with_first_end)
        .filter(~col("is_run"))
        .select(*df.columns, first_end)
    )
