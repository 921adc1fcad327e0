"""Data retention: erase the names of employees hired before the retention cutoff."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    when,
)

from hireforge.feeds import BATCH_COLUMN
from hireforge.functions.casts import hire_date, to_id
from hireforge.operators.batches import cluster_by_batch, filter_batches
from hireforge.operators.combine import union_by_name
from hireforge.operators.joins import lookup_join
from hireforge.operators.sizes import materialize_with_size
from hireforge.plans.audit import Step, audited
from hireforge.sources.rewrites import finish_rewrite, rewrite
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import Table


@dataclass(frozen=True)
class ErasureResult:
    """Run summary. `leftovers` lists directories from earlier runs that may still contain names; no job deletes them."""

    rows_read: int
    names_erased: int
    leftovers: list[str]


def erase_names(
    spark: SparkSession,
    cutoff: date,
    bronze_table: str,
    silver_table: str,
    task_name: str,
    log_table: str,
) -> ErasureResult:
    """Set `name` to null in bronze and silver for every ID whose latest hire date across both is before `cutoff`.

    IDs with no hire date never expire, and rows with no ID use their own hire date. All rows and all other values are
    preserved, so the marts are unaffected. Files are rewritten in place, and only for batches with names to erase.
    If interrupted, rerun the job: no rows are lost, and other jobs refuse to write to the table until then.
    """
    bronze, silver = tables = Table(spark, bronze_table), Table(spark, silver_table)
    with audited(spark, task_name, log_table, Step.UPKEEP) as run, ScratchFolder(
        spark
    ) as scratch:
        for table in tables:
            finish_rewrite(table)
        hire_dates_df = union_by_name(
            table.read().select(to_id("id").alias("_id"), hire_date().alias("_hired"))
            for table in tables
        )
        latest_hires_df = (
            hire_dates_df.dropna().groupBy("_id").agg(F.max("_hired").alias("_hired"))
        )
        expired_df, size = materialize_with_size(
            latest_hires_df.filter(col("_hired") < cutoff), ["_id"], scratch
        )

        # A row dated on or after the cutoff prevents its ID from expiring, so it skips the lookup and the shuffle.
        may_expire = isnotnull("name") & coalesce(
            hire_date() < cutoff, to_id("id").isNotNull()
        )

        def redact_expired_names(df: DataFrame) -> DataFrame:
            """Return the rows that may expire, nulling expired names before they are written to scratch storage."""
            joined_df = lookup_join(
                df.filter(may_expire).withColumn("_id", to_id("id")),
                expired_df,
                ["_id"],
                size=size,
            )
            flagged_df = joined_df.select(
                *df.columns, (isnull("_id") | isnotnull("_hired")).alias("_erased")
            )
            return scratch.materialize(
                flagged_df.withColumn("name", when(~col("_erased"), col("name")))
            )

        df = bronze.read()
        run.source_count, redacted_df = df.count(), redact_expired_names(df)
        bronze_erased_count, batch_times = (
            redacted_df.filter("_erased")
            .agg(count("*"), collect_set(BATCH_COLUMN))
            .first()
        )
        if bronze_erased_count:
            rewrite(
                bronze,
                _union_batches_for_write(
                    bronze,
                    df.filter(~may_expire),
                    redacted_df.drop("_erased"),
                    batch_times,
                ),
            )
        run.target_count = bronze_erased_count

        df = silver.read()
        run.source_count += df.count()
        redacted_df = redact_expired_names(df)
        if silver_erased_count := redacted_df.filter("_erased").count():
            rewrite(
                silver, df.filter(~may_expire).unionByName(redacted_df.drop("_erased"))
            )
        run.target_count += silver_erased_count
    return ErasureResult(
        run.source_count,
        run.target_count,
        [str(path) for table in tables for path in table.leftovers()],
    )


def _union_batches_for_write(
    bronze: Table,
    unchanged_df: DataFrame,
    redacted_df: DataFrame,
    batch_times: list[datetime],
) -> DataFrame:
    """Union both inputs, clustered by batch. Rows read directly from a batch partition are already clustered."""
    if bronze.partition_column != BATCH_COLUMN:
        return cluster_by_batch(
            unchanged_df.unionByName(redacted_df)
        ).sortWithinPartitions(BATCH_COLUMN)
    clustered_df = cluster_by_batch(
        filter_batches(redacted_df, batch_times)
    ).sortWithinPartitions(BATCH_COLUMN)
    return filter_batches(unchanged_df, batch_times).unionByName(clustered_df)
