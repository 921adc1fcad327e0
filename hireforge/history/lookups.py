"""Change history of the department and job lookups. Each bronze batch of a lookup is a full snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lead,
    lit,
    struct,
    to_date,
    when,
    year,
)

from hireforge.feeds import BATCH_COLUMN, DEPARTMENTS, Feed
from hireforge.functions.casts import hire_date
from hireforge.operators.conform import cast_bronze_batches
from hireforge.operators.dedup import deduplicate_within_batches
from hireforge.operators.joins import lookup_join


def get_lookup_changes(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the entries 'added', 'renamed' or 'removed' in each snapshot. Merges never propagate the removals."""
    # The unpartitioned window only processes one row per snapshot.
    next_snapshots = (
        bronze.select(BATCH_COLUMN)
        .distinct()
        .withColumn("next_list", lead(BATCH_COLUMN).over(Window.orderBy(BATCH_COLUMN)))
    )
    entries = lookup_join(
        _get_lookup_entries(bronze, feed), next_snapshots, [BATCH_COLUMN], "inner"
    )

    # Each entry is the new state in its own snapshot and the old state in the next one.
    batch_by_side = create_map(
        lit("new"), col(BATCH_COLUMN), lit("old"), col("next_list")
    )
    entry_pairs = (
        entries.select(
            "id",
            struct("label").alias("entry"),
            explode(batch_by_side).alias("side", BATCH_COLUMN),
        )
        .dropna(subset=BATCH_COLUMN)
        .groupBy(BATCH_COLUMN, "id")
        .agg(
            *(
                F.max(when(col("side") == side, col("entry"))).alias(side)
                for side in ("old", "new")
            )
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("renamed")
    )
    return entry_pairs.filter(~old.eqNullSafe(new)).select(
        BATCH_COLUMN,
        "id",
        change_type.alias("change"),
        old["label"].alias("old_label"),
        new["label"].alias("new_label"),
    )


def count_hires_by_historical_name(
    hires: DataFrame, bronze_departments: DataFrame
) -> DataFrame:
    """Count hires per department and year, using the department name as of the hire date.

    Hires that predate a department's first snapshot use its earliest name. Hires are pre-aggregated by
    day, so even the largest department's as-of window has only one row per day and one per snapshot.
    """
    daily_hires = (
        hires.groupBy("department_id", hire_date().alias("day"))
        .agg(count("*").alias("hires"))
        .dropna()
    )
    department_snapshots = _get_lookup_entries(bronze_departments, DEPARTMENTS).select(
        col("id").alias("department_id"),
        to_date(BATCH_COLUMN).alias("day"),
        struct(BATCH_COLUMN, "label").alias("listing"),
    )
    as_of_window = Window.partitionBy("department_id").orderBy("day")
    unbounded_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effective_entry = coalesce(
        F.max("listing").over(as_of_window), F.min("listing").over(unbounded_window)
    )
    return (
        daily_hires.unionByName(department_snapshots, allowMissingColumns=True)
        .withColumn("listing", effective_entry)
        .filter(isnotnull("hires") & isnotnull("listing"))
        .groupBy(
            "department_id",
            col("listing.label").alias("department"),
            year("day").alias("hire_year"),
        )
        .agg(F.sum("hires").alias("hires"))
    )


def _get_lookup_entries(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return one (id, label, process_date) row per snapshot and valid id."""
    return deduplicate_within_batches(
        cast_bronze_batches(bronze, feed).dropna(subset="id"), ["id"]
    ).toDF("id", "label", BATCH_COLUMN)
