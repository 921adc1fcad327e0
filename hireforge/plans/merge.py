"""Merge stage: cast bronze batches, deduplicate them by key and upsert them into silver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit
from pyspark.sql.types import StructType

from hireforge.feeds import BATCH_COLUMN, FEEDS, Feed, find_feed
from hireforge.functions.times import timestamp_literal
from hireforge.operators.batches import (
    filter_batches_after,
    filter_batches,
    filter_latest_batch,
)
from hireforge.operators.conform import conform_to_schema
from hireforge.operators.dedup import has_null_key, null_key_batch, replay_batches
from hireforge.operators.joins import bucket_join, lookup_join
from hireforge.operators.sizes import TableSize
from hireforge.operators.upsert import ACTION, INSERTED, KEPT, UPDATED, upsert
from hireforge.plans.audit import SUCCESS, StageRun, Step, audited
from hireforge.sources.catalog import BucketSpec
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import Progress, Table

# Keys of the progress metadata committed with the silver data.
_HIGH_WATER_MARK_KEY = "merged_through:{job}"
_NULL_KEY_BATCHES = "keyless_batches"

BatchSelector = Callable[[Table], DataFrame]
"""Selects the rows to merge from a bronze table."""


@dataclass(frozen=True)
class MergeCounts:
    """Row counts for a merge. `updated` counts matched silver rows, whether or not their values changed."""

    source_rows: int
    duplicate_rows: int
    updated: int
    inserted: int
    kept: int

    @property
    def affected(self) -> int:
        return self.updated + self.inserted

    @property
    def target_rows(self) -> int:
        return self.kept + self.affected


class DeduplicatedSource:
    """Bronze rows cast to the target schema and deduplicated by key.

    Metrics are observed while `rows` is written and are available only after that write.
    """

    def __init__(
        self, raw_df: DataFrame, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.keys = keys
        self._seen = Observation()
        deduplicated_df = replay_batches(
            conform_to_schema(raw_df, schema, keep=[BATCH_COLUMN]),
            keys,
            count_as="_rows",
        )
        size_metrics = (
            F.count("*").alias("count"),
            F.sum("_rows").alias("read"),
            *TableSize.aggregates(deduplicated_df, keys),
        )
        batch_metrics = F.max(BATCH_COLUMN).alias("newest"), collect_set(
            null_key_batch(keys)
        ).alias("keyless")
        self.rows = deduplicated_df.observe(
            self._seen, *size_metrics, *batch_metrics
        ).drop("_rows")

    @property
    def count(self) -> int:
        return self._seen.get["count"]

    @property
    def source_rows(self) -> int:
        return self._seen.get["read"] or 0

    @property
    def size(self) -> TableSize:
        return TableSize(self._seen.get["key_bytes"], self._seen.get["row_bytes"])

    def marks(self, previous_progress: dict, job: str | None = None) -> dict:
        """Return the progress metadata to commit when `job` merges these rows into a table with `previous_progress`."""
        null_key_batches = {
            *previous_progress.get(_NULL_KEY_BATCHES, ()),
            *map(datetime.isoformat, self._seen.get["keyless"]),
        }
        job_progress = (
            {_HIGH_WATER_MARK_KEY.format(job=job): self._seen.get["newest"].isoformat()}
            if job and self.count
            else {}
        )
        return {_NULL_KEY_BATCHES: sorted(null_key_batches), **job_progress}


def newest_batch(bronze: Table) -> DataFrame:
    """The newest batch of a table. If it is partitioned by batch, older batches are not even listed."""
    bronze_df = bronze.read()
    if bronze.partition_column != BATCH_COLUMN:
        return filter_latest_batch(bronze_df)
    batches = (
        filter_batches(bronze_df, [batch_time])
        for batch_time in reversed(bronze.partitions())
        if batch_time
    )
    return next(
        (batch_df for batch_df in batches if not batch_df.isEmpty()), bronze_df.limit(0)
    )


def merge(
    spark: SparkSession,
    bronze_table: str,
    silver_table: str,
    feed_name: str,
    task_name: str,
    log_table: str,
    *,
    batches: BatchSelector = newest_batch,
    job: str | None = None,
    trail_table: str | None = None,
    before_write: Callable[[DataFrame], None] | None = None,
    feeds: Iterable[Feed] = FEEDS,
) -> MergeCounts:
    """Upsert bronze rows into silver by the feed's keys, and log the run.

    `batches` selects the source rows, by default the latest batch. Multiple batches are applied in a single
    merge, equivalent to merging them sequentially, oldest first. The schema comes from the silver table.
    The silver write is atomic. `trail_table`, if given, is overwritten with the merged rows and the
    action taken on each. `before_write` is called with the cast, deduplicated rows about to be merged.
    See `write_merge` for `job`.
    """
    with audited(spark, task_name, log_table, Step.FIND_KEYS) as run:
        bronze = Table(spark, bronze_table)
        silver = Table(spark, silver_table)
        target_df, source = prepare_merge(
            run, lambda: batches(bronze), silver, find_feed(feed_name, feeds)
        )
        counts = write_merge(silver, target_df, source, job, trail_table, before_write)
        run.source_count, run.target_count = counts.source_rows, counts.affected
    return counts


def write_merge(
    silver: Table,
    target_df: DataFrame,
    source: DeduplicatedSource,
    job: str | None,
    trail_table: str | None = None,
    before_write: Callable[[DataFrame], None] | None = None,
) -> MergeCounts:
    """Merge the source and target returned by `prepare_merge` and write the result to silver.

    A `job` that must not miss a batch has its own high-water mark, advanced only by its own merges. It may therefore
    read a batch that another job has already merged. That batch is reapplied so that older batches do not overwrite it,
    but its null-key row is not inserted again.
    """
    previous_progress = silver.progress
    source_df = source.rows
    if job:
        high_water_mark = get_high_water_mark(silver, job) or datetime.min
        merged_batches = [
            timestamp_literal(ts)
            for ts in map(
                datetime.fromisoformat, previous_progress.get(_NULL_KEY_BATCHES, ())
            )
            if ts > high_water_mark
        ]
        source_df = source_df.filter(
            ~(has_null_key(source.keys) & col(BATCH_COLUMN).isin(merged_batches))
        )
    source_df = source_df.select(target_df.columns)
    get_progress = partial(source.marks, previous_progress, job)

    with ScratchFolder(silver.spark) as scratch:
        if before_write is None and not silver.buckets and target_df.isEmpty():
            action_counts = store_merged(
                silver,
                _write_and_read_audit_trail(
                    source_df.withColumn(ACTION, lit(INSERTED)), trail_table
                ),
                get_progress,
            )
        else:
            # The upsert reads the source several times, so materialize it to avoid recomputation.
            source_df = scratch.materialize(source_df)
            if before_write:
                before_write(source_df)
            merged_df, bucket_spec = upsert_into(
                silver, target_df, source_df, source.keys, source.size
            )
            merged_df = _write_and_read_audit_trail(merged_df, trail_table)
            if source.count:
                action_counts = store_merged(
                    silver, merged_df, get_progress, bucket_spec
                )
            else:
                action_counts = {UPDATED: 0, INSERTED: 0, KEPT: target_df.count()}
    return MergeCounts(
        source.source_rows, source.source_rows - source.count, **action_counts
    )


def upsert_into(
    silver: Table,
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    size: TableSize,
    only_changes: bool = False,
) -> tuple[DataFrame, BucketSpec | None]:
    """Build the upsert of a materialized source no larger than `size`. Return the result and its bucket spec, if any."""
    build_upsert = partial(
        upsert,
        target_df,
        source_df,
        keys,
        only_changes=only_changes,
        source_is_unique=True,
    )
    if silver.buckets and silver.buckets.keys == list(keys):
        return build_upsert(join=bucket_join), silver.buckets
    return build_upsert(join=partial(lookup_join, how="full", size=size)), None


def merge_since_last_success(
    spark: SparkSession,
    bronze_table: str,
    silver_table: str,
    feed_name: str,
    task_name: str,
    log_table: str,
    *,
    feeds: Iterable[Feed] = FEEDS,
) -> MergeCounts:
    """Merge every batch timestamped after the start of the task's last successful run, so none is skipped.

    This run's log entry advances that cutoff only on success. Silver also stores the task's high-water mark,
    so a run interrupted between the merge and the log write is not repeated.
    """
    job = f"catch-up of {task_name}"

    def read_pending_batches(bronze: Table) -> DataFrame:
        log_df = Table(spark, log_table).read()
        successful_runs_df = log_df.filter(
            (col("task_name") == task_name) & (col("status") == SUCCESS)
        )
        cutoffs = [successful_runs_df.agg(F.max("start_date")).first()[0]]
        if spark.catalog.tableExists(silver_table):
            cutoffs.append(get_high_water_mark(Table(spark, silver_table), job))
        return filter_batches_after(
            bronze.read(), max(filter(None, cutoffs), default=None)
        )

    tables = bronze_table, silver_table
    return merge(
        spark,
        *tables,
        feed_name,
        task_name,
        log_table,
        batches=read_pending_batches,
        job=job,
        feeds=feeds,
    )


def rebuild_silver(
    spark: SparkSession,
    bronze_table: str,
    silver_table: str,
    feed_name: str,
    task_name: str,
    log_table: str,
    *,
    trail_table: str | None = None,
    feeds: Iterable[Feed] = FEEDS,
) -> int:
    """Rebuild silver from scratch by replaying every bronze batch, and return the new row count.

    `trail_table`, if given, is overwritten with the same rows and the source batch of each.
    """
    with audited(spark, task_name, log_table, Step.FIND_KEYS) as run:
        bronze = Table(spark, bronze_table)
        silver = Table(spark, silver_table)
        target_df, source = prepare_merge(
            run, bronze.read, silver, find_feed(feed_name, feeds)
        )
        rebuilt_df = _write_and_read_audit_trail(source.rows, trail_table).select(
            target_df.columns
        )
        run.target_count = silver.replace(rebuilt_df, lambda: source.marks({}))
        run.source_count = source.source_rows
    return run.target_count


def prepare_merge(
    run: StageRun, read_bronze: Callable[[], DataFrame], silver: Table, feed: Feed
) -> tuple[DataFrame, DeduplicatedSource]:
    """Run the read and transform steps of a merge, and return the target rows and the deduplicated source.

    The slice number of a sliced table is a derived partition column, so it is excluded from both.
    """
    run.step = Step.READ_BRONZE
    raw_df = run.source = read_bronze()

    run.step = Step.READ_SILVER
    target_df = silver.read()
    if silver.partition_column:
        target_df = target_df.drop(silver.partition_column)

    run.step = Step.TRANSFORM
    source = DeduplicatedSource(raw_df, target_df.schema, feed.keys)

    run.step = Step.MERGE
    return target_df, source


def get_high_water_mark(silver: Table, job: str) -> datetime | None:
    """Return the timestamp of the latest batch merged by `job`. It is committed atomically with the data."""
    high_water_mark = silver.progress.get(_HIGH_WATER_MARK_KEY.format(job=job))
    return datetime.fromisoformat(high_water_mark) if high_water_mark else None


def store_merged(
    silver: Table,
    merged_df: DataFrame,
    progress: Progress | None = None,
    bucket_spec: BucketSpec | None = None,
) -> dict[str, int]:
    """Overwrite silver with an upsert result and return the row count per action."""
    observation = Observation()
    silver.replace(observe_action_counts(merged_df, observation), progress, bucket_spec)
    return observation.get


def observe_action_counts(merged_df: DataFrame, observation: Observation) -> DataFrame:
    """Attach `observation` to count rows per action when the upsert result is written, and drop the action column."""
    count_exprs = (
        count_if(col(ACTION) == action).alias(action)
        for action in (UPDATED, INSERTED, KEPT)
    )
    return merged_df.observe(observation, *count_exprs).drop(ACTION)


def _write_and_read_audit_trail(df: DataFrame, trail_table: str | None) -> DataFrame:
    if trail_table is None:
        return df
    audit_trail = Table(df.sparkSession, trail_table)
    audit_trail.replace(df)
    return audit_trail.read()
