"""Repair jobs for data quality failures: bad batches, duplicate silver keys and missing lookup entries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from hireforge.feeds import BATCH_COLUMN, COLUMN_BY_LOOKUP, Feed
from hireforge.operators.batches import filter_batches_before, filter_batches
from hireforge.operators.conform import conform_to_schema, cast_bronze_batches
from hireforge.operators.dedup import (
    deduplicate_by_key,
    get_latest_records,
    repeated_keys,
)
from hireforge.operators.joins import lookup_join
from hireforge.operators.sizes import materialize_with_size
from hireforge.sources.rewrites import finish_rewrite
from hireforge.sources.scratch import ScratchFolder, materialize
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import BIGINT


def removed_duplicates_spec(feed: Feed) -> TableSpec:
    """Return the spec of the table that stores the rows removed from silver by deduplication."""
    return TableSpec(f"set_aside_{feed.name}", feed.silver_schema.add("copies", BIGINT))


def find_batch_with_most_nulls(
    bronze_df: DataFrame, feed: Feed, column: str
) -> datetime | None:
    """Return the batch with the most nulls in `column` after casting. Ties go to the latest batch."""
    null_counts_df = (
        cast_bronze_batches(bronze_df, feed)
        .groupBy(BATCH_COLUMN)
        .agg(count_if(isnull(column)).alias("nulls"))
    )
    return null_counts_df.agg(
        F.max(struct("nulls", BATCH_COLUMN))[BATCH_COLUMN]
    ).first()[0]


def withdraw_batch(
    spark: SparkSession,
    feed: Feed,
    batch_time: datetime,
    bronze_table: str,
    silver_table: str,
    quarantine_table: str,
) -> int:
    """Move a batch from bronze to quarantine, roll it back in silver, and return its row count.

    Safe to rerun after an interruption: the bronze partition is dropped last and the earlier steps are idempotent.
    """
    bronze = Table(spark, bronze_table)
    silver = Table(spark, silver_table)
    finish_rewrite(bronze)
    if batch_time not in bronze.partitions():
        return 0
    bronze_df = bronze.read()
    silver_df = silver.read()
    quarantined_count = Table(spark, quarantine_table).replace_partitions(
        filter_batches(bronze_df, [batch_time])
    )
    with ScratchFolder(spark) as scratch:
        typed_df = conform_to_schema(bronze_df, silver_df.schema, keep=[BATCH_COLUMN])
        silver.replace(
            _roll_back_batch(silver_df, typed_df, feed.keys, batch_time, scratch)
        )
    bronze.drop_partitions([batch_time])
    return quarantined_count


def collapse_repeated_keys(
    spark: SparkSession, feed: Feed, silver_table: str, duplicates_table: str
) -> int:
    """Deduplicate silver to one row per non-null key, keeping the row that a merge would choose.

    A merge alone never removes existing duplicates. Each distinct removed row is written to `duplicates_table`
    with its count in `copies`. That write precedes the silver overwrite and happens once per silver version,
    so the job is safe to rerun after an interruption. Returns the number of keys that had duplicates.
    """
    silver = Table(spark, silver_table)
    keys = list(feed.keys)
    silver_df = silver.read()
    with ScratchFolder(spark) as scratch:
        duplicate_keys_df = scratch.materialize(repeated_keys(silver_df, keys).dropna())
        key_count = duplicate_keys_df.count()
        if key_count == 0:
            return 0
        duplicates_df = lookup_join(silver_df, duplicate_keys_df, keys, "left_semi")
        deduplicated_df = scratch.materialize(deduplicate_by_key(duplicates_df, keys))
        weighted_df = duplicates_df.withColumn("copies", lit(1)).unionByName(
            deduplicated_df.withColumn("copies", lit(-1))
        )
        removed_df = (
            weighted_df.groupBy(silver_df.columns)
            .agg(F.sum("copies").alias("copies"))
            .filter(col("copies") > 0)
        )
        Table(spark, duplicates_table).append_once(
            removed_df, f"repeats-in-{silver.version}"
        )
        silver.replace(
            lookup_join(silver_df, duplicate_keys_df, keys, "left_anti").unionByName(
                deduplicated_df
            )
        )
    return key_count


def restore_lookup_entries(
    spark: SparkSession,
    lookup: Feed,
    bronze_table: str,
    silver_table: str,
    hires_table: str,
) -> DataFrame:
    """Backfill a silver lookup with bronze-only entries that hires reference, so the marts count those hires.

    Entries can be missing because a snapshot was never merged, or because they were removed from the source before
    the next merge. Other entries are unchanged. Returns the added entries with their latest batch and `hires` count.
    """
    silver = Table(spark, silver_table)
    lookup_df = silver.read()
    hires_by_lookup_id = (
        Table(spark, hires_table)
        .read()
        .groupBy(col(COLUMN_BY_LOOKUP[lookup]).alias("id"))
    )
    missing_ids_df = hires_by_lookup_id.agg(count("*").alias("hires")).join(
        lookup_df, "id", "left_anti"
    )
    latest_df = get_latest_records(
        conform_to_schema(
            Table(spark, bronze_table).read(), lookup_df.schema, keep=[BATCH_COLUMN]
        ),
        ["id"],
    )
    restored_df = materialize(latest_df.join(missing_ids_df, "id"))
    if not restored_df.isEmpty():
        silver.replace(lookup_df.unionByName(restored_df.select(lookup_df.columns)))
    return restored_df


def _roll_back_batch(
    silver_df: DataFrame,
    typed_df: DataFrame,
    keys: Sequence[str],
    batch_time: datetime,
    scratch: ScratchFolder,
) -> DataFrame:
    """Revert each silver row that equals a batch row to its previous version, or delete it if there is none.

    Full-row comparison is limited to rows whose key appears in the batch.
    """
    keys = list(keys)
    record = struct(*silver_df.columns)
    batch_df = scratch.materialize(
        filter_batches(typed_df, [batch_time])
        .dropna(subset=keys)
        .select(*keys, record.alias("_record"))
        .distinct()
    )
    batch_keys_df, size = materialize_with_size(
        batch_df.select(keys).distinct(), keys, scratch
    )
    join_batch_keys = partial(lookup_join, lookup=batch_keys_df, keys=keys, size=size)
    history_df = join_batch_keys(
        filter_batches_before(typed_df, batch_time), how="left_semi"
    )
    previous_df = scratch.materialize(
        get_latest_records(history_df, keys).select(*keys, record.alias("_previous"))
    )
    repairs_df = lookup_join(batch_df, previous_df, keys).select(
        "_record", "_previous", lit(True).alias("_tainted")
    )

    candidates_df = scratch.materialize(
        join_batch_keys(silver_df, how="left_semi").select(record.alias("_record"))
    )
    flagged_df = lookup_join(
        candidates_df, scratch.materialize(repairs_df), ["_record"]
    )
    retained_df = flagged_df.filter(isnull("_tainted") | isnotnull("_previous"))
    repaired_df = retained_df.select(
        coalesce("_previous", "_record").alias("_row")
    ).select("_row.*")
    return join_batch_keys(silver_df, how="left_anti").unionByName(repaired_df)
