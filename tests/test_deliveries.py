"""End-to-end tests from landing to gold, including exactly-once processing of deliveries. All files are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from hireforge.plans.deliveries import load_deliveries
from hireforge.plans.full_run import run_all_stages
from hireforge.plans.setup import create_tables
from hireforge.sources import versions
from hireforge.sources.catalog import CatalogEntry
from hireforge.sources.tables import Table
from hireforge.warehouse import HIRES_BY_QUARTER, CHECK_RESULTS
from tests.support.frames import FEBRUARY, JANUARY, MARCH, to_multiset, read_table_rows
from tests.support.jobs import HireTables, list_data_files, failing_at, killed_at

EXPECTED_LOADED_ROWS = to_multiset(
    [(1, "Ana"), (2, "Bo"), (None, "first"), (None, "second")]
)


@pytest.fixture
def two_deliveries(landing):
    landing.land(JANUARY, "1,Zoe,2021-01-01,1,1", "2,Bo,2021-05-01,1,1", ",first")
    landing.land(FEBRUARY, "1,Ana,2021-12-01,1,1", ",second")
    return str(landing)


def test_full_run_loads_landing_files_through_to_gold(
    spark, warehouse, hires, landing, two_deliveries
):
    landing.land(JANUARY, "1,Sales", feed="Departments")
    landing.land(JANUARY, "1,Clerk", feed="jobs")
    landing.land(JANUARY, "1,Travel", feed="cost_centres")
    check_results = run_all_stages(spark, warehouse, two_deliveries)
    assert read_table_rows(spark, warehouse.name(HIRES_BY_QUARTER)) == to_multiset(
        [("Sales", "Clerk", 0, 1, 0, 1)]
    )
    assert (
        read_table_rows(spark, warehouse.name(CHECK_RESULTS)).total()
        == len(check_results)
        == 3
    )
    successful_tasks = ["ingest_hired_employees", "load_gold", "quality_checks"]
    successful_tasks += [
        f"{stage}_{feed.name}"
        for stage in ("ingest", "merge")
        for feed in warehouse.feeds
    ]
    assert read_table_rows(spark, hires.log, "task_name", "status") == to_multiset(
        [
            ("ingest_cost_centres", "ERROR"),
            *((task_name, "Success") for task_name in successful_tasks),
        ]
    )


def test_gold_load_is_skipped_when_any_merge_fails(
    spark, warehouse, hires, landing, two_deliveries
):
    landing.land(JANUARY, "1,Clerk", feed="jobs")
    fault = failing_at(
        Table,
        "replace",
        OSError("made-up fault"),
        lambda table, *_: table.name.endswith("silver_jobs"),
    )
    with fault, pytest.raises(OSError, match="made-up"):
        run_all_stages(spark, warehouse, two_deliveries)
    assert hires.names() == EXPECTED_LOADED_ROWS
    assert ("load_gold",) not in read_table_rows(spark, hires.log, "task_name")


@pytest.mark.parametrize(
    ("owner", "method"),
    [
        pytest.param(Table, "append_once", id="after the ledger"),
        pytest.param(Table, "finish_append", id="with bronze rows written aside"),
        pytest.param(CatalogEntry, "add_partitions", id="with bronze rows moved in"),
        pytest.param(versions, "finish_version", id="during the merge"),
        pytest.param(CatalogEntry, "set_location", id="before the merge is logged"),
    ],
)
def test_new_process_resumes_after_crash(
    spark, warehouse, two_deliveries, owner, method
):
    with killed_at(owner, method):
        load_deliveries(spark, warehouse, two_deliveries)
    restarted_warehouse = replace(warehouse, database=f"{warehouse.database}_restarted")
    create_tables(spark, restarted_warehouse)
    load_deliveries(spark, restarted_warehouse, two_deliveries)
    hires = HireTables(spark, restarted_warehouse)
    assert hires.names() == EXPECTED_LOADED_ROWS
    assert read_table_rows(spark, hires.bronze, "process_date") == to_multiset(
        [(JANUARY,)] * 3 + [(FEBRUARY,)] * 2
    )


def test_recovery_is_unaffected_by_intervening_standalone_merge(
    spark, warehouse, hires, two_deliveries
):
    with killed_at(versions, "finish_version"):
        load_deliveries(spark, warehouse, two_deliveries)
    hires.merge()
    load_deliveries(spark, warehouse, two_deliveries)
    assert hires.names() == EXPECTED_LOADED_ROWS


def test_restart_loads_remaining_delivery_after_crash_between_appends(
    spark, warehouse, hires, two_deliveries
):
    with killed_at(Table, "append", when=lambda table, df: table.name == hires.log):
        load_deliveries(spark, warehouse, two_deliveries, appends_at_once=1)
    assert Table(spark, hires.bronze).partitions() == [JANUARY]
    load_deliveries(spark, warehouse, two_deliveries)
    assert hires.names() == EXPECTED_LOADED_ROWS


def test_rerun_without_new_deliveries_leaves_files_unchanged(
    spark, warehouse, hires, two_deliveries
):
    def list_table_files():
        return [
            list_data_files(spark, name)
            for name in (hires.bronze, hires.silver, hires.log)
        ]

    load_deliveries(spark, warehouse, two_deliveries)
    files_before = list_table_files()
    load_deliveries(spark, warehouse, two_deliveries)
    assert list_table_files() == files_before


def test_backdated_delivery_becomes_latest_batch(spark, warehouse, hires, landing):
    landing.land(MARCH, "1,Ana")
    load_deliveries(spark, warehouse, str(landing))
    landing.land(JANUARY, "2,Bo")
    load_deliveries(spark, warehouse, str(landing))
    assert hires.names() == to_multiset([(1, "Ana"), (2, "Bo")])
    assert Table(spark, hires.bronze).partitions() == [
        MARCH,
        MARCH.replace(microsecond=1),
    ]
