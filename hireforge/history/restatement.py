"""Point-in-time silver snapshots and mart restatements caused by late-arriving or corrected records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from hireforge.feeds import BATCH_COLUMN, HIRES, Feed
from hireforge.functions.casts import hire_date, hired_in
from hireforge.functions.times import timestamp_literal
from hireforge.marts.quarters import REPORT_YEAR
from hireforge.operators.batches import filter_batches_before
from hireforge.operators.conform import cast_bronze_batches
from hireforge.operators.dedup import replay_batches


def silver_as_of(bronze_df: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Rebuild the silver rows from all batches before `as_of`. Later batches are not read."""
    return replay_batches(
        cast_bronze_batches(filter_batches_before(bronze_df, as_of), feed), feed.keys
    ).drop(BATCH_COLUMN)


def quarter_close(year: int, quarter: int) -> datetime:
    """Return the quarter's exclusive end, which is the start of the next quarter."""
    return datetime(year + quarter // 4, quarter * 3 % 12 + 1, 1)


def get_quarter_restatements(
    bronze_hires_df: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare hire counts at quarter close with the latest counts, per department id and quarter.

    `added` counts ids found only in the latest snapshot, and `removed` those found only at quarter close.
    A single aggregation computes each id's latest version and its version at all four quarter closes,
    so bronze is shuffled once instead of five times.
    """
    quarter_cutoffs = {
        quarter: timestamp_literal(quarter_close(year, quarter))
        for quarter in (1, 2, 3, 4)
    }
    # The quarter is derived from the preceding struct fields, so it does not affect version ordering.
    quarter_of_year = when(hired_in(year), F.quarter(hire_date())).alias("quarter")
    version = col("version")
    snapshots_df = (
        cast_bronze_batches(bronze_hires_df, HIRES)
        .dropna(subset="id")
        .withColumn("version", struct(BATCH_COLUMN, *HIRES.values, quarter_of_year))
        .groupBy("id")
        .agg(
            F.max(version).alias("now"),
            *(
                F.max(when(col(BATCH_COLUMN) < cutoff, version)).alias(f"at_{quarter}")
                for quarter, cutoff in quarter_cutoffs.items()
            ),
        )
    )
    group_keys_df = snapshots_df.select(
        *map(_department_quarter_key, snapshots_df.columns[1:])
    )

    latest_key = col("now")
    keys_at_close = [
        when(col(f"at_{quarter}.quarter") == quarter, col(f"at_{quarter}"))
        for quarter in quarter_cutoffs
    ]
    observations = [
        _build_observation(
            group_key, at_close=True, still_there=group_key.eqNullSafe(latest_key)
        )
        for group_key in keys_at_close
    ]
    observations.append(
        _build_observation(latest_key, at_close=False, still_there=lit(False))
    )

    at_close_count = count_if("at_close")
    latest_count = count_if(~col("at_close"))
    unchanged_count = count_if("still_there")
    return (
        group_keys_df.select(inline(array(*observations)))
        .filter(isnotnull("cell"))
        .groupBy("cell.department_id", "cell.quarter")
        .agg(
            at_close_count.alias("at_close"),
            latest_count.alias("latest"),
            (latest_count - unchanged_count).alias("added"),
            (at_close_count - unchanged_count).alias("removed"),
        )
    )


def _department_quarter_key(state: str) -> Column:
    """Return the (department_id, quarter) key of the `state` column, or null if it holds no hire in the report year."""
    return when(
        isnotnull(f"{state}.quarter"),
        struct(f"{state}.department_id", f"{state}.quarter"),
    ).alias(state)


def _build_observation(
    group_key: Column, at_close: bool, still_there: Column
) -> Column:
    return struct(
        group_key.alias("cell"),
        lit(at_close).alias("at_close"),
        still_there.alias("still_there"),
    )
