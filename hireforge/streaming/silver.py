"""Incrementally maintain a silver table from the bronze stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from hireforge.feeds import Feed
from hireforge.operators.conform import conform_to_schema
from hireforge.operators.dedup import has_null_key, repeated_keys
from hireforge.operators.joins import lookup_join, salted_join
from hireforge.operators.sizes import get_broadcast_threshold, materialize_with_size
from hireforge.operators.upsert import (
    ACTION,
    INSERTED,
    KEPT,
    UPDATED,
    build_change_feed,
)
from hireforge.plans.audit import Step, audited
from hireforge.plans.merge import (
    DeduplicatedSource,
    prepare_merge,
    store_merged,
    upsert_into,
)
from hireforge.plans.slices import AffectedSlices
from hireforge.sources.rewrites import finish_rewrite, was_rewritten
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import Table, TableSpec
from hireforge.streaming.current import (
    DEFAULT_SLICES,
    upsert_versions,
    current_versions_spec,
)
from hireforge.streaming.increments import MicroBatch, StreamSource, start

_PROBED_ROWS = 10_000


def streamed_versions_spec(
    spark: SparkSession, feed: Feed, silver_table: str, num_slices: int = DEFAULT_SLICES
) -> TableSpec:
    """Return the spec of the table that tracks which version of each record the stream wrote to `silver_table`."""
    silver = Table(spark, silver_table)
    schema = (
        silver.read()
        .select([name for name in silver.columns if name != silver.partition_column])
        .schema
    )
    return current_versions_spec(
        silver_table.rpartition(".")[2], schema, feed.keys, num_slices
    )


def merge_increments(
    spark: SparkSession,
    source: StreamSource,
    feed: Feed,
    silver_table: str,
    versions_table: str,
    task_name: str,
    log_table: str,
) -> StreamingQuery:
    """Upsert each bronze micro-batch into silver, with the same result as merging the bronze batches oldest first.

    A row only replaces an older version in `versions_table`, which is created from `streamed_versions_spec`. Arrival
    order and micro-batch boundaries therefore do not matter, and the silver schema is unchanged. A micro-batch that
    changes no values writes no silver files. For a partitioned table, only the changed partitions are rewritten.
    """
    silver = Table(spark, silver_table)
    versions = Table(spark, versions_table)

    def merge_batch(micro_batch: MicroBatch) -> None:
        with audited(
            spark, task_name, log_table, Step.READ_SILVER
        ) as run, ScratchFolder(spark) as scratch:
            target_df, deduped = prepare_merge(
                run, lambda: micro_batch.rows, silver, feed
            )
            typed_df = conform_to_schema(micro_batch.rows, target_df.schema)
            changes_df = upsert_versions(
                versions, deduped.rows, typed_df, feed.keys, micro_batch.token, scratch
            )
            run.source_count = deduped.source_rows
            if changes_df is not None and not _is_micro_batch_applied(
                silver, micro_batch
            ):
                run.target_count = _apply_changes(
                    silver, target_df, changes_df, deduped, micro_batch, scratch
                )

    return start(source.table_rows(spark, feed.bronze_schema), source, merge_batch)


def _is_micro_batch_applied(silver: Table, micro_batch: MicroBatch) -> bool:
    if not silver.partition_column:
        return micro_batch.has_replaced(silver)
    finish_rewrite(silver)
    return was_rewritten(silver, micro_batch.token)


def _apply_changes(
    silver: Table,
    target_df: DataFrame,
    changes_df: DataFrame,
    deduped: DeduplicatedSource,
    micro_batch: MicroBatch,
    scratch: ScratchFolder,
) -> int:
    """Upsert the new record versions that differ from silver, and return the number of rows updated or inserted."""
    keys = deduped.keys
    is_null_key = has_null_key(deduped.keys)
    new_df, old_df = (
        changes_df.dropna(subset=side).select(f"{side}.*").select(target_df.columns)
        for side in ("new", "old")
    )
    if silver.partition_column:
        target_df = AffectedSlices(silver, new_df, keys).rows
    # Diffing a large change set would shuffle silver again, which gains nothing if the whole table is rewritten anyway.
    exceeds_broadcast_threshold = deduped.size.key_bytes > get_broadcast_threshold(
        silver.spark
    )
    use_single_join = (
        exceeds_broadcast_threshold
        and not silver.partition_column
        and _sample_has_changes(target_df, new_df, deduped, scratch)
    )
    if use_single_join:
        updates_df, size = new_df, deduped.size
        unchanged_duplicate_count = _count_unchanged_duplicates(
            target_df.filter(~is_null_key), new_df, keys, scratch
        )
    else:
        # Identical null-key rows come from different batches and must all be kept, so only deduplicate keyed rows.
        diff_df = (
            build_change_feed(target_df, new_df.filter(~is_null_key), keys)
            .filter("change != 'before'")
            .drop("change")
            .distinct()
        )
        updates_df, size = materialize_with_size(
            diff_df.unionByName(new_df.filter(is_null_key)), keys, scratch
        )
        unchanged_duplicate_count = 0
        if updates_df.isEmpty():
            return 0

    affected_slices = (
        AffectedSlices(silver, updates_df, keys) if silver.partition_column else None
    )
    target_df = affected_slices.rows if affected_slices else target_df
    merged_df, buckets = upsert_into(
        silver,
        target_df.filter(~is_null_key),
        updates_df,
        keys,
        size,
        only_changes=use_single_join,
    )
    # Null keys never match in a join, so the row previously inserted by the same batch is removed by value.
    retained_df = target_df.filter(is_null_key).exceptAll(old_df.filter(is_null_key))
    merged_df = merged_df.unionByName(retained_df.withColumn(ACTION, lit(KEPT)))
    if affected_slices:
        return affected_slices.store_merged(merged_df, micro_batch.token)
    action_counts = store_merged(silver, merged_df, micro_batch.mark, buckets)
    return action_counts[UPDATED] + action_counts[INSERTED] + unchanged_duplicate_count


def _sample_has_changes(
    target_df: DataFrame,
    new_df: DataFrame,
    deduped: DeduplicatedSource,
    scratch: ScratchFolder,
) -> bool:
    """Return whether a sample of `new_df` changes the target. Only used to choose between equivalent plans."""
    sample_df = scratch.materialize(
        new_df.sample(min(1.0, _PROBED_ROWS / deduped.count), seed=0)
    )
    return not build_change_feed(target_df, sample_df, deduped.keys).isEmpty()


def _count_unchanged_duplicates(
    target_df: DataFrame, new_df: DataFrame, keys: Sequence[str], scratch: ScratchFolder
) -> int:
    """Count target rows that already match `new_df` but count as updated because another row with their key changes."""
    duplicate_keys_df, size = materialize_with_size(
        repeated_keys(target_df, keys), keys, scratch
    )
    if not size.key_bytes:
        return 0
    duplicates_df, updates_df = (
        lookup_join(df, duplicate_keys_df, keys, "left_semi", size).select(
            *keys, struct(*target_df.columns).alias(side)
        )
        for df, side in ((target_df, "_old"), (new_df, "_new"))
    )
    is_equal = col("_old") == col("_new")
    grouped = salted_join(duplicates_df, updates_df, list(keys), "inner").groupBy(*keys)
    counts_df = grouped.agg(
        count_if(is_equal).alias("_equal"), bool_or(~is_equal).alias("_changes")
    )
    return counts_df.filter("_changes").agg(F.sum("_equal")).first()[0] or 0
