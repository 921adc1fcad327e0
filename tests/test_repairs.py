"""Tests that the repair and purge jobs modify only the intended data and are idempotent."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest

from hireforge.feeds import HIRES, JOBS
from hireforge.plans import repairs, retention
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import quarantine_spec
from tests.support.frames import (
    FEBRUARY,
    JANUARY,
    MARCH,
    to_multiset,
    append_rows,
    read_table_rows,
)
from tests.support.jobs import list_data_files, killed_at, killed_in_overwrite


@pytest.mark.parametrize("stop", [None, "replace", "drop_partitions"])
def test_withdraw_batch_quarantines_rows_and_rolls_back_silver(
    spark, warehouse, hires, stop
):
    hires.add_batch(JANUARY, ("1", "Ana"))
    hires.add_batch(
        FEBRUARY, ("1", "faulty"), ("2", "faulty"), ("3", "faulty"), (None, "faulty")
    )
    hires.add_batch(MARCH, ("3", "Cy"))
    hires.add_silver((1, "faulty"), (2, "faulty"), (3, "Cy"), (None, "faulty"))
    unaffected_files = list_data_files(spark, hires.bronze) - list_data_files(
        spark, hires.bronze, "=2022-02"
    )
    quarantine_table = warehouse.create(spark, quarantine_spec(HIRES))
    roll_back = partial(
        repairs.withdraw_batch,
        spark,
        HIRES,
        FEBRUARY,
        hires.bronze,
        hires.silver,
        quarantine_table,
    )
    if stop:
        with killed_at(Table, stop):
            roll_back()

    assert [roll_back(), roll_back()] == [4, 0]
    assert hires.names() == to_multiset([(1, "Ana"), (3, "Cy"), (None, "faulty")])
    assert read_table_rows(
        spark, quarantine_table, "name", "process_date"
    ) == to_multiset([("faulty", FEBRUARY)] * 4)
    assert list_data_files(spark, hires.bronze) == unaffected_files


def test_withdraw_batch_rejects_unpartitioned_table_before_writing(
    spark, warehouse, hires
):
    unpartitioned_table = warehouse.create(
        spark, TableSpec("flat_bronze", HIRES.bronze_schema)
    )
    append_rows(
        spark, unpartitioned_table, [("1", "faulty", None, None, None, JANUARY)]
    )
    hires.add_silver((1, "faulty"))
    with pytest.raises(ValueError, match="not partitioned"):
        repairs.withdraw_batch(
            spark,
            HIRES,
            JANUARY,
            unpartitioned_table,
            hires.silver,
            warehouse.create(spark, quarantine_spec(HIRES)),
        )
    assert hires.names() == to_multiset([(1, "faulty")])


def test_purge_removes_only_superseded_rows_past_retention(spark, hires):
    hires.add_batch(JANUARY - timedelta(days=1), ("01", "superseded"))
    hires.add_batch(JANUARY, ("1", "superseded"), ("2", "last"), (None, "keyless"))
    hires.add_batch(FEBRUARY, ("1", "recent"))
    hires.add_batch(MARCH, ("1", "last"), (None, "keyless"))
    recent_files = list_data_files(spark, hires.bronze, "=2022-02") | list_data_files(
        spark, hires.bronze, "=2022-03"
    )
    purge = partial(
        retention.purge_superseded, spark, HIRES, hires.bronze, MARCH - FEBRUARY
    )

    assert [row.rows_purged for row in sorted(purge().collect())] == [1, 1, 0, 0]
    assert [row.rows_purged for row in purge().collect()] == [0, 0, 0]
    assert read_table_rows(spark, hires.bronze, "name") == to_multiset(
        [("last",), ("keyless",)] * 2 + [("recent",)]
    )
    assert Table(spark, hires.bronze).partitions() == [JANUARY, FEBRUARY, MARCH]
    assert recent_files <= list_data_files(spark, hires.bronze)


def test_purge_recovers_from_crash_during_overwrite_without_data_loss(spark, hires):
    hires.add_batch(JANUARY, ("1", "superseded"), ("2", "only copy"))
    hires.add_batch(MARCH, ("1", "last"))
    purge = partial(
        retention.purge_superseded, spark, HIRES, hires.bronze, timedelta(0)
    )
    with killed_in_overwrite(hires.bronze):
        purge()
    assert read_table_rows(spark, hires.bronze, "name") == to_multiset([("last",)])
    purge()
    assert read_table_rows(spark, hires.bronze, "name") == to_multiset(
        [("only copy",), ("last",)]
    )


def test_removed_duplicates_are_archived_once_despite_crash(spark, warehouse, hires):
    hires.add_silver(
        (1, "Ana"),
        (1, "Bo"),
        (1, "Bo"),
        (1, "Bo"),
        (2, "Cy"),
        (None, "Di"),
        (None, "Di"),
    )
    duplicates_table = warehouse.create(spark, repairs.removed_duplicates_spec(HIRES))
    deduplicate = partial(
        repairs.collapse_repeated_keys, spark, HIRES, hires.silver, duplicates_table
    )
    with killed_at(Table, "replace"):
        deduplicate()
    assert [deduplicate(), deduplicate()] == [1, 0]
    assert hires.names() == to_multiset(
        [(1, "Bo"), (2, "Cy"), (None, "Di"), (None, "Di")]
    )
    assert read_table_rows(spark, duplicates_table, "name", "copies") == to_multiset(
        [("Ana", 1), ("Bo", 2)]
    )


def test_restores_only_missing_lookup_entries_that_are_referenced(
    spark, warehouse, hires
):
    hires.add_lookups()
    hires.add_silver(
        *((None, None, None, None, job_id) for job_id in (1, 3, 3, 9, None))
    )
    bronze_table = warehouse.bronze(JOBS.name)
    silver_table = warehouse.silver(JOBS.name)
    bronze_rows = [
        ("1", "Renamed", MARCH),
        ("3", "Welder", JANUARY),
        ("03", "Fitter", FEBRUARY),
        ("4", "Unused", MARCH),
    ]
    append_rows(spark, bronze_table, [*bronze_rows, (None, "Keyless", MARCH)])
    restore = partial(
        repairs.restore_lookup_entries,
        spark,
        JOBS,
        bronze_table,
        silver_table,
        hires.silver,
    )
    assert [to_multiset(restore()), to_multiset(restore())] == [
        to_multiset([(3, "Fitter", FEBRUARY, 2)]),
        to_multiset([]),
    ]
    assert read_table_rows(spark, silver_table) == to_multiset(
        [(1, "Clerk"), (2, "Analyst"), (3, "Fitter")]
    )
