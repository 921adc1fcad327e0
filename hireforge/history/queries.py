"""Bronze history reports that run against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireforge.feeds import DEPARTMENTS, FEEDS, HIRES, JOBS, LOOKUPS
from hireforge.folder import ScratchWarehouse, TableFolder
from hireforge.history import lookups, restatement, versions
from hireforge.history.batches import get_merge_status
from hireforge.marts.quarters import REPORT_YEAR, hires_by_quarter
from hireforge.operators import batches
from hireforge.operators.combine import union_feed_reports
from hireforge.operators.conform import conform_to_schema
from hireforge.operators.dedup import deduplicate_by_key, get_latest_records
from hireforge.operators.upsert import build_change_feed
from hireforge.sources.scratch import materialize
from hireforge.warehouse import RUN_LOG, bronze_of


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently ingested batch of hires, unmodified."""
    return batches.filter_latest_batch(TableFolder(spark, folder).bronze(HIRES))


def last_record_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest bronze record for each raw hire id."""
    return get_latest_records(TableFolder(spark, folder).bronze(HIRES), HIRES.keys)


def merge_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pre-image, post-image and insert rows of the next hires merge, without modifying silver."""
    tables = TableFolder(spark, folder)
    silver = tables.silver(HIRES)
    deduplicated = deduplicate_by_key(
        conform_to_schema(
            batches.filter_latest_batch(tables.bronze(HIRES)), silver.schema
        ),
        HIRES.keys,
    )
    return build_change_feed(silver, materialize(deduplicated), HIRES.keys)


def hire_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of hires to a scratch table and return it."""
    warehouse = ScratchWarehouse(spark, folder)
    history_table = warehouse.empty(versions.get_history_spec(HIRES))
    versions.write_version_history(
        spark, HIRES, warehouse.view(bronze_of(HIRES)), history_table
    )
    return spark.table(history_table)


def batch_replay_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the inserted, changed and unchanged hires in each batch."""
    return versions.compute_replay_metrics(
        TableFolder(spark, folder).bronze(HIRES), HIRES
    )


def skipped_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List every bronze batch and whether a successful merge ever processed it as the latest batch."""
    tables = TableFolder(spark, folder)
    return get_merge_status(
        {feed: tables.bronze(feed) for feed in FEEDS}, tables.read(RUN_LOG)
    )


def lookup_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departments and jobs added, renamed or removed between consecutive full snapshots."""
    tables = TableFolder(spark, folder)
    return union_feed_reports(
        LOOKUPS, lambda feed: lookups.get_lookup_changes(tables.bronze(feed), feed)
    )


def hires_by_historic_department(spark: SparkSession, folder: str) -> DataFrame:
    """Count hires by year and by department name as of the hire date."""
    tables = TableFolder(spark, folder)
    return lookups.count_hires_by_historical_name(
        tables.silver(HIRES), tables.bronze(DEPARTMENTS)
    )


def hires_by_quarter_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Build the quarterly mart from the hires and lookup names ingested by the end of the report year."""
    tables = TableFolder(spark, folder)
    year_end = restatement.quarter_close(REPORT_YEAR, 4)
    snapshots = (
        restatement.silver_as_of(tables.bronze(feed), feed, year_end)
        for feed in (HIRES, DEPARTMENTS, JOBS)
    )
    return hires_by_quarter(*snapshots)


def quarter_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each department's quarterly hire counts have changed since quarter close."""
    return restatement.get_quarter_restatements(
        TableFolder(spark, folder).bronze(HIRES)
    )
