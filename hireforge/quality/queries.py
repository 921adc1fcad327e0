"""Entry points for running data quality reports on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireforge.concurrency import run_for_each
from hireforge.feeds import (
    COLUMN_BY_LOOKUP,
    FEEDS,
    HIRES,
    LOOKUP_BY_COLUMN,
    LOOKUPS,
    Feed,
)
from hireforge.folder import HIRE_FILE_LINES, ScratchWarehouse, TableFolder
from hireforge.operators.combine import (
    union_feed_reports,
    union_by_name,
    with_feed_name,
)
from hireforge.operators.sketches import find_frequent_values
from hireforge.quality import (
    deliveries,
    estimates,
    lines,
    parity,
    reentries,
    values,
    verdict_history,
)
from hireforge.warehouse import BIGINT, DATE, CHECK_RESULTS, bronze_of, columns

DOMINANT_SHARE = 0.002


def qc_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in each silver table."""
    tables = TableFolder(spark, folder)

    def find_feed_duplicates(feed: Feed) -> DataFrame:
        return with_feed_name(
            parity.find_duplicate_keys(tables.silver(feed), feed.keys), feed
        )

    return union_by_name(run_for_each(spark, find_feed_duplicates, FEEDS))


def qc_count_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bronze key counts with silver row counts per feed and break down the difference."""
    tables = TableFolder(spark, folder)
    return union_feed_reports(
        FEEDS,
        lambda feed: parity.compare_row_counts(
            tables.bronze(feed), tables.silver(feed), feed
        ),
    )


def qc_null_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare null counts between deduplicated bronze and silver, per feed and column."""
    tables = TableFolder(spark, folder)
    return union_feed_reports(
        FEEDS,
        lambda feed: parity.compare_null_counts(
            tables.bronze(feed), tables.silver(feed), feed.keys
        ),
    )


def qc_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find hires whose silver rows are missing, extra, or different from their latest bronze record."""
    tables = TableFolder(spark, folder)
    return parity.reconcile_rows(tables.bronze(HIRES), tables.silver(HIRES), HIRES)


def qc_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find bronze ids and hire dates that cannot be cast to their target types."""
    target_schema = columns(
        id=BIGINT, department_id=BIGINT, job_id=BIGINT, datetime=DATE
    )
    return values.find_cast_failures(
        TableFolder(spark, folder).bronze(HIRES), target_schema
    )


def qc_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids with multiple raw representations in bronze, per feed."""
    tables = TableFolder(spark, folder)
    return union_feed_reports(
        FEEDS, lambda feed: values.find_key_collisions(tables.bronze(feed))
    )


def qc_conflicting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find hire ids with conflicting rows within a batch."""
    return values.find_conflicting_versions(
        TableFolder(spark, folder).bronze(HIRES), HIRES
    )


def qc_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find department and job ids referenced by silver hires but missing from the silver lookup tables."""
    tables = TableFolder(spark, folder)
    return values.find_orphan_references(
        tables.silver(HIRES),
        {name: tables.silver(feed) for name, feed in LOOKUP_BY_COLUMN.items()},
        {name: tables.bronze(feed) for name, feed in LOOKUP_BY_COLUMN.items()},
    )


def qc_batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column in each batch of hires."""
    return values.profile_batches(
        TableFolder(spark, folder).bronze(HIRES), list(HIRES.columns)
    )


def qc_repeated_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches of hires that are exact duplicates of an earlier batch."""
    return deliveries.find_duplicate_batches(TableFolder(spark, folder).bronze(HIRES))


def qc_batch_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in the department and job distributions between consecutive batches."""
    return deliveries.compute_distribution_drift(
        TableFolder(spark, folder).bronze(HIRES), list(LOOKUP_BY_COLUMN)
    )


def qc_shared_lookup_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate department and job names, which the quarterly mart combines or shows as near-duplicates."""
    tables = TableFolder(spark, folder)
    hires = tables.silver(HIRES)
    return union_feed_reports(
        LOOKUPS,
        lambda feed: values.find_duplicate_names(
            tables.silver(feed), hires, COLUMN_BY_LOOKUP[feed]
        ),
    )


def qc_mendable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hires that can be recovered from split, semicolon-separated and comma-padded lines."""
    return lines.repair_malformed_lines(
        TableFolder(spark, folder).read(HIRE_FILE_LINES), HIRES
    )


def qc_results_unpack(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the check result history into typed metric rows."""
    return verdict_history.parse_check_results(
        TableFolder(spark, folder).read(CHECK_RESULTS)
    )


def approx_count_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct id counts in bronze, silver and their union, per feed."""
    tables = TableFolder(spark, folder)
    return union_feed_reports(
        FEEDS,
        lambda feed: estimates.estimate_key_counts(
            tables.bronze(feed), tables.silver(feed)
        ),
    )


def approx_key_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-batch and cumulative employee counts using one stored sketch per batch."""
    warehouse = ScratchWarehouse(spark, folder)
    sketch_table = warehouse.empty(estimates.BATCH_SKETCHES)
    estimates.update_batch_sketches(
        spark, warehouse.view(bronze_of(HIRES)), sketch_table
    )
    return estimates.key_growth(spark.table(sketch_table))


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lag between hire date and record arrival for each department."""
    return estimates.compute_arrival_lag(TableFolder(spark, folder).bronze(HIRES))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent values in each bronze hire column, such as placeholder ids and dates."""
    return find_frequent_values(
        TableFolder(spark, folder).bronze(HIRES), list(HIRES.columns), DOMINANT_SHARE
    )


def duplicate_hire_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster ids that refer to the same hire."""
    return reentries.find_reentry_clusters(TableFolder(spark, folder).bronze(HIRES))
