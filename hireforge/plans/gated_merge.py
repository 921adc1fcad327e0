"""Merge with a data quality gate that quarantines batches with too many cast failures."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    initcap,
    lit,
    struct,
    when,
)

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.operators.batches import (
    filter_batches_after,
    cluster_by_batch,
    filter_batches,
    exclude_batches,
)
from hireforge.operators.conform import conform_to_schema, lost_by_cast
from hireforge.operators.dedup import null_key_batch
from hireforge.plans.audit import Step, audited
from hireforge.plans.checks import append_check_results, time_of_test
from hireforge.plans.merge import DeduplicatedSource, write_merge, get_high_water_mark
from hireforge.sources.scratch import ScratchFolder, materialize
from hireforge.sources.tables import Table
from hireforge.warehouse import LAYERED_SCOPE_COLUMN

MAX_INVALID_RATIO = 0.05

_JOB = "gate"


def gated_merge(
    spark: SparkSession,
    feed: Feed,
    *,
    bronze_table: str,
    silver_table: str,
    quarantine_table: str,
    verdict_table: str,
    task_name: str,
    log_table: str,
    allowed_share: float = MAX_INVALID_RATIO,
) -> DataFrame:
    """Validate the batches this job has not yet processed and merge those that pass into silver, oldest first.

    A row is invalid if casting loses any of its values. A batch whose invalid ratio exceeds `allowed_share`
    is quarantined unchanged and does not block later batches. Each batch gets exactly one check result, even
    if the job is interrupted and rerun. Bronze is scanned once, plus a second read of the rejected batches.

    Returns one row per batch: row_count, damaged_rows, accepted, and the silver row count after that batch.
    """
    if not 0 <= allowed_share <= 1:
        raise ValueError(f"allowed_share must be from 0 to 1, got {allowed_share}")
    silver, quarantine, check_results = (
        Table(spark, name) for name in (silver_table, quarantine_table, verdict_table)
    )
    with audited(spark, task_name, log_table, Step.READ_SILVER) as run, ScratchFolder(
        spark
    ) as scratch:
        target_df = silver.read()
        high_water_mark = get_high_water_mark(silver, _JOB) or datetime.min

        run.step = Step.READ_BRONZE
        quarantined_batches = [
            batch_time
            for batch_time in quarantine.partitions()
            if batch_time > high_water_mark
        ]
        raw_df = run.source = exclude_batches(
            filter_batches_after(Table(spark, bronze_table).read(), high_water_mark),
            quarantined_batches,
        )

        run.step = Step.TRANSFORM
        deduplicated_df = scratch.materialize(
            _deduplicate_with_counts(raw_df, target_df, feed)
        )
        batch_stats_df = scratch.materialize(
            _validate_batches(deduplicated_df, allowed_share)
        )
        rejected_batches_expr = collect_list(when(~col("accepted"), col(BATCH_COLUMN)))
        rejected_batches, run.source_count = batch_stats_df.agg(
            rejected_batches_expr, coalesce(F.sum("row_count"), lit(0))
        ).first()
        accepted_df = exclude_batches(deduplicated_df, rejected_batches)
        report_df = materialize(
            _with_silver_row_count(batch_stats_df, accepted_df, target_df, feed)
        )

        run.step = Step.MERGE
        existing_results_df = check_results.read().withColumnRenamed(
            LAYERED_SCOPE_COLUMN, "tested_tables"
        )
        append_check_results(
            check_results,
            _verdicts(batch_stats_df, feed).join(
                existing_results_df, ["name_of_test", "tested_tables"], "left_anti"
            ),
        )
        if rejected_batches:
            quarantine.append(
                cluster_by_batch(filter_batches(raw_df, rejected_batches))
            )
        run.target_count = write_merge(
            silver,
            target_df,
            DeduplicatedSource(accepted_df, target_df.schema, feed.keys),
            _JOB,
        ).affected
    return report_df


def _deduplicate_with_counts(
    raw_df: DataFrame, target_df: DataFrame, feed: Feed
) -> DataFrame:
    """Deduplicate by batch and key, adding the total and invalid row counts of each group."""
    flagged_df = raw_df.withColumn(
        "_damaged", reduce(or_, map(lost_by_cast, target_df.schema))
    )
    max_row = F.max(struct(*target_df.columns)).alias("_row")
    count_exprs = count("*").alias("row_count"), count_if("_damaged").alias(
        "damaged_rows"
    )
    typed_df = conform_to_schema(
        flagged_df, target_df.schema, keep=[BATCH_COLUMN, "_damaged"]
    )
    return (
        typed_df.groupBy(BATCH_COLUMN, *feed.keys)
        .agg(max_row, *count_exprs)
        .select("_row.*", BATCH_COLUMN, "row_count", "damaged_rows")
    )


def _validate_batches(deduplicated_df: DataFrame, allowed_share: float) -> DataFrame:
    counts_df = deduplicated_df.groupBy(BATCH_COLUMN).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "damaged_rows"))
    )
    # Use decimal arithmetic so that a batch exactly at the threshold is accepted.
    return counts_df.withColumn(
        "accepted",
        col("damaged_rows") <= col("row_count") * Decimal(str(allowed_share)),
    )


def _with_silver_row_count(
    batch_stats_df: DataFrame, accepted_df: DataFrame, target_df: DataFrame, feed: Feed
) -> DataFrame:
    """Add the running silver row count, counting each new key in the first accepted batch that contains it."""
    keys = list(feed.keys)
    new_keys_df = (
        accepted_df.groupBy(*keys, null_key_batch(keys))
        .agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
        .join(target_df.select(keys).distinct(), keys, "left_anti")
    )
    insert_counts_df = new_keys_df.groupBy(BATCH_COLUMN).agg(
        count("*").alias("inserted")
    )
    # The unpartitioned window is safe because there is only one row per batch.
    cumulative_inserts = coalesce(
        F.sum("inserted").over(Window.orderBy(BATCH_COLUMN)), lit(0)
    )
    initial_count = target_df.agg(count("*")).scalar()
    return (
        batch_stats_df.join(insert_counts_df, BATCH_COLUMN, "left")
        .withColumn("silver_rows", initial_count + cumulative_inserts)
        .drop("inserted")
    )


def _verdicts(batch_stats_df: DataFrame, feed: Feed) -> DataFrame:
    return batch_stats_df.select(
        lit("Values lost by casting in a batch").alias("name_of_test"),
        concat(
            lit(f"Bronze {feed.name}, batch "), col(BATCH_COLUMN).cast("string")
        ).alias("tested_tables"),
        lit(time_of_test()).alias("time_of_test"),
        format_string(
            "{'row_count': %d, 'damaged_rows': %d}", "row_count", "damaged_rows"
        ).alias("results"),
        initcap(col("accepted").cast("string")).alias("conclusion"),
    )
