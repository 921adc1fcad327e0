"""End-to-end pipeline from landing files to the gold layer."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hireforge.concurrency import run_for_each, run_concurrently
from hireforge.feeds import Feed
from hireforge.marts.quarters import REPORT_YEAR
from hireforge.plans.audit import Step, audited
from hireforge.plans.checks import Verdict, run_checks
from hireforge.plans.deliveries import load_deliveries
from hireforge.plans.gold import SilverTables, load_gold
from hireforge.plans.merge import merge
from hireforge.plans.setup import set_up
from hireforge.warehouse import (
    DEPARTMENTS_ABOVE_MEAN,
    HIRES_BY_QUARTER,
    RUN_LOG,
    CHECK_RESULTS,
    Warehouse,
)


def run_all_stages(
    spark: SparkSession,
    warehouse: Warehouse,
    landing_path: str,
    year: int = REPORT_YEAR,
) -> list[Verdict]:
    """Set up the tables, ingest and merge pending deliveries, load gold, and return the quality check results.

    Gold is loaded only after every merge has succeeded. Safe to rerun after an interruption or failure.
    """
    set_up(spark, warehouse)
    load_deliveries(spark, warehouse, landing_path)
    _, check_results = run_concurrently(
        spark,
        lambda: load_warehouse_gold(spark, warehouse, year),
        lambda: run_logged_checks(spark, warehouse),
    )
    return check_results


def load_from_bronze(
    spark: SparkSession, warehouse: Warehouse, year: int = REPORT_YEAR
) -> list[Verdict]:
    """Merge each feed's latest batch from externally loaded bronze, load gold, and return the quality check results."""

    def merge_latest_batch(feed: Feed) -> None:
        tables = (warehouse.bronze(feed.name), warehouse.silver(feed.name))
        log_table = warehouse.name(RUN_LOG)
        merge(spark, *tables, feed.name, f"merge_{feed.name}", log_table, feeds=[feed])

    run_for_each(spark, merge_latest_batch, warehouse.feeds)
    return run_concurrently(
        spark,
        lambda: load_warehouse_gold(spark, warehouse, year),
        lambda: run_warehouse_checks(spark, warehouse),
    )[1]


def load_warehouse_gold(
    spark: SparkSession, warehouse: Warehouse, year: int = REPORT_YEAR
) -> int:
    """Run the gold stage on the warehouse's tables."""
    mart_tables = warehouse.name(HIRES_BY_QUARTER), warehouse.name(
        DEPARTMENTS_ABOVE_MEAN
    )
    return load_gold(
        spark,
        SilverTables.of(warehouse),
        *mart_tables,
        "load_gold",
        warehouse.name(RUN_LOG),
        year=year,
    )


def run_logged_checks(
    spark: SparkSession, warehouse: Warehouse, raise_on_fail: bool = False
) -> list[Verdict]:
    """Run the quality checks on all warehouse feeds and record the number of results in the run log."""
    with audited(spark, "quality_checks", warehouse.name(RUN_LOG), Step.CHECKS) as run:
        check_results = run_warehouse_checks(spark, warehouse, raise_on_fail)
        run.source_count = run.target_count = len(check_results)
    return check_results


def run_warehouse_checks(
    spark: SparkSession, warehouse: Warehouse, raise_on_fail: bool = False
) -> list[Verdict]:
    """Run the quality checks on all warehouse feeds without writing to the run log."""
    bronze_tables = {feed: warehouse.bronze(feed.name) for feed in warehouse.feeds}
    silver_tables = {feed: warehouse.silver(feed.name) for feed in warehouse.feeds}
    return run_checks(
        spark,
        bronze_tables,
        silver_tables,
        warehouse.name(CHECK_RESULTS),
        raise_on_fail=raise_on_fail,
    )
