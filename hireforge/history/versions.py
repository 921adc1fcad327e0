"""Record version history (SCD Type 2) across batches.

Rows are deduplicated by key and batch before any window function runs, so a window partition holds at most
one row per batch, even for a placeholder id shared by thousands of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.operators.conform import cast_bronze_batches
from hireforge.operators.dedup import deduplicate_within_batches, null_key_batch
from hireforge.operators.groups import GroupWindow, apply_per_group
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import FLAG, INT, TIME, columns


def get_history_spec(feed: Feed) -> TableSpec:
    """Return the spec of the feed's history table, which stores each record version and its validity interval."""
    keys = {name: feed.columns[name] for name in feed.keys}
    values = {name: feed.columns[name] for name in feed.values}
    schema = columns(
        **keys,
        version_no=INT,
        **values,
        valid_from=TIME,
        valid_to=TIME,
        is_current=FLAG,
    )
    return TableSpec(f"history_{feed.name}", schema)


def build_version_history(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per version of each non-null key. Unchanged values do not create a new version."""
    key_window = _key_window_by_batch(feed)

    def build_versions(typed: DataFrame, _: GroupWindow) -> DataFrame:
        changes = _deduplicate_and_flag_changes(typed, feed).filter(
            coalesce("_differs", lit(True))
        )
        return changes.select(
            *feed.keys,
            row_number().over(key_window).alias("version_no"),
            *feed.values,
            col(BATCH_COLUMN).alias("valid_from"),
            lead(BATCH_COLUMN).over(key_window).alias("valid_to"),
        )

    keyed = cast_bronze_batches(bronze, feed).dropna(subset=list(feed.keys))
    return apply_per_group(keyed, feed.keys, build_versions).withColumn(
        "is_current", isnull("valid_to")
    )


def write_version_history(
    spark: SparkSession, feed: Feed, bronze_table: str, history_table: str
) -> int:
    """Overwrite the history table and return the number of versions written."""
    return Table(spark, history_table).replace(
        build_version_history(Table(spark, bronze_table).read(), feed)
    )


def compute_replay_metrics(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count inserted, changed and unchanged rows per batch, as if merging all batches in order into an empty table."""
    deduplicated = apply_per_group(
        cast_bronze_batches(bronze, feed),
        feed.keys,
        lambda typed, _: _deduplicate_and_flag_changes(typed, feed),
    )
    batch_metrics = deduplicated.groupBy(BATCH_COLUMN).agg(
        F.sum("_rows").alias("source_rows"),
        count_if(isnull("_differs")).alias("inserted"),
        count_if("_differs").alias("changed"),
        count_if(~col("_differs")).alias("unchanged"),
    )
    # The unpartitioned window is safe because there is only one row per batch.
    return batch_metrics.withColumn(
        "total_rows", F.sum("inserted").over(Window.orderBy(BATCH_COLUMN))
    )


def _deduplicate_and_flag_changes(typed: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate each batch, adding `_rows` (source row count) and `_differs` (changed from the key's previous row).

    `_differs` is null for a key's first row and for rows with a null key. Inside a struct, nulls compare as equal.
    """
    values = struct(*feed.values)
    has_changed = when(
        null_key_batch(feed.keys).isNull(),
        values != lag(values).over(_key_window_by_batch(feed)),
    )
    return deduplicate_within_batches(typed, feed.keys, count_as="_rows").withColumn(
        "_differs", has_changed
    )


def _key_window_by_batch(feed: Feed) -> WindowSpec:
    return Window.partitionBy(*feed.keys).orderBy(BATCH_COLUMN)
