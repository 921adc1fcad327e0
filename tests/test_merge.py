"""Tests for the output and run logs of the bronze-to-silver merge jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from hireforge.feeds import HIRES
from hireforge.functions.times import warehouse_now
from hireforge.plans import slices
from hireforge.plans.buckets import bucket_silver
from hireforge.plans.gated_merge import gated_merge
from hireforge.plans.merge import (
    MergeCounts,
    merge,
    merge_since_last_success,
    rebuild_silver,
)
from hireforge.sources import versions
from hireforge.sources.catalog import BucketSpec
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import (
    DATE,
    INT,
    TEXT,
    CHECK_RESULTS,
    columns,
    quarantine_spec,
    silver_of,
)
from tests.support.frames import FEBRUARY, JANUARY, MARCH, to_multiset, read_table_rows
from tests.support.jobs import (
    list_data_files,
    failing_at,
    killed_at,
    killed_in_overwrite,
)


def test_latest_batch_is_upserted_and_counted(hires):
    hires.add_silver((1, "old"), (1, "older"), (2, "untouched"), (None, "keyless"))
    hires.add_batch(JANUARY, ("2", "never merged"))
    hires.add_batch(
        FEBRUARY, ("01", None), ("3", "Ana"), (" 3", "Bo"), ("n/a", "Cy"), (None, "Al")
    )
    assert hires.merge() == MergeCounts(
        source_rows=5, duplicate_rows=2, updated=2, inserted=2, kept=2
    )
    expected = to_multiset(
        [
            (1, None),
            (1, None),
            (2, "untouched"),
            (3, "Bo"),
            (None, "keyless"),
            (None, "Cy"),
        ]
    )
    assert hires.names() == expected
    assert hires.runs() == to_multiset([("merge", "Success", 5, 4)])

    hires.merge()
    assert hires.names() == expected + to_multiset([(None, "Cy")])


def test_empty_bronze_does_not_rewrite_silver(spark, hires):
    hires.add_silver((1, "Ana"))
    files_before = list_data_files(spark, hires.silver)
    assert hires.merge() == MergeCounts(0, 0, 0, 0, kept=1)
    assert list_data_files(spark, hires.silver) == files_before


def test_merge_uses_silver_table_schema(spark, warehouse, hires):
    narrow_table = warehouse.create(
        spark, TableSpec("narrow", columns(datetime=DATE, id=INT))
    )
    hires.add_batch(JANUARY, ("7", "Ana", "2021-3-5 late"))
    merge(spark, hires.bronze, narrow_table, HIRES.name, "merge", hires.log)
    assert read_table_rows(spark, narrow_table) == to_multiset([(date(2021, 3, 5), 7)])


@pytest.mark.parametrize(
    ("fault", "step"),
    [
        ({"feed_name": "cost_centres"}, "Error using the mappings"),
        ({"bronze_table": "{database}.missing"}, "Error reading bronze"),
        (
            {"silver_table": "{database}.missing"},
            "Error reading columns and schema from silver",
        ),
        ({"silver_table": "{database}.wider"}, "Error applying Transformations"),
        ({}, "Error in Merge"),
    ],
)
def test_run_log_records_first_failing_step(spark, warehouse, hires, fault, step):
    warehouse.create(spark, TableSpec("wider", HIRES.silver_schema.add("badge", TEXT)))
    hires.add_batch(JANUARY, ("1", "Ana"))
    merge_kwargs = {
        "bronze_table": hires.bronze,
        "silver_table": hires.silver,
        "feed_name": HIRES.name,
    }
    merge_kwargs |= {
        name: value.format(database=warehouse.database) for name, value in fault.items()
    }
    with failing_at(
        versions, "finish_version", OSError("made-up fault")
    ), pytest.raises(Exception) as exc_info:
        merge(spark, task_name="merge", log_table=hires.log, **merge_kwargs)
    (run,) = spark.table(hires.log).collect()
    assert (run.status, run.error_msg, run.target_count) == (
        "ERROR",
        f"{step}: {exc_info.value}",
        0,
    )
    assert run.source_count == (
        0 if fault.keys() & {"feed_name", "bronze_table"} else 1
    )
    assert not hires.names()


def test_incremental_merge_processes_each_batch_once(hires):
    run_incremental_merge = partial(hires.merge, merge_since_last_success)
    hires.add_batch(JANUARY, ("1", "Zoe"), ("2", "Bo"), (None, "first"))
    hires.add_batch(FEBRUARY, ("1", "Ana"), (None, "second"))
    with failing_at(
        versions, "finish_version", OSError("made-up fault")
    ), pytest.raises(OSError, match="made-up"):
        run_incremental_merge()
    with killed_at(Table, "append", when=lambda table, df: table.name == hires.log):
        run_incremental_merge()
    assert run_incremental_merge().source_rows == 0

    hires.add_batch(warehouse_now(), ("3", "Cy"))
    assert run_incremental_merge().source_rows == 1
    assert hires.names() == to_multiset(
        [(1, "Ana"), (2, "Bo"), (3, "Cy"), (None, "first"), (None, "second")]
    )


def test_incremental_merge_handles_prior_standard_merge_by_another_task(spark, hires):
    hires.add_batch(JANUARY, ("1", "Zoe"), ("2", "Bo"), (None, "first"))
    hires.add_batch(FEBRUARY, ("1", "Ana"), (None, "second"))
    merge(spark, hires.bronze, hires.silver, HIRES.name, "by hand", hires.log)
    hires.merge(merge_since_last_success)
    assert hires.names() == to_multiset(
        [(1, "Ana"), (2, "Bo"), (None, "first"), (None, "second")]
    )


def test_rebuild_replaces_drifted_silver(hires):
    hires.add_silver((1, "edited by hand"), (9, "unknown to bronze"))
    hires.add_batch(JANUARY, ("1", "Zoe"), ("2", "Bo"))
    hires.add_batch(FEBRUARY, ("1", "Ana"))
    assert hires.merge(rebuild_silver) == 2
    assert hires.names() == to_multiset([(1, "Ana"), (2, "Bo")])
    assert hires.runs() == to_multiset([("merge", "Success", 3, 2)])


@pytest.fixture
def gate(spark, warehouse, hires):
    return partial(
        gated_merge,
        spark,
        HIRES,
        bronze_table=hires.bronze,
        silver_table=hires.silver,
        quarantine_table=warehouse.create(spark, quarantine_spec(HIRES)),
        verdict_table=warehouse.name(CHECK_RESULTS),
        task_name="gate",
        log_table=hires.log,
        allowed_share=0.5,
    )


def test_quality_gate_quarantines_only_batches_above_error_threshold(
    spark, warehouse, hires, gate
):
    hires.add_silver((1, "old"))
    hires.add_batch(JANUARY, ("1", "Ana"), ("n/a", "at the limit"))
    hires.add_batch(FEBRUARY, ("2", "Bo", None, "7.5"))
    assert to_multiset(gate()) == to_multiset(
        [(JANUARY, 2, 1, True, 2), (FEBRUARY, 1, 1, False, 2)]
    )

    hires.add_batch(MARCH, ("3", "Cy"), ("3", "Al"))
    assert to_multiset(gate()) == to_multiset([(MARCH, 2, 0, True, 3)])
    assert hires.names() == to_multiset([(1, "Ana"), (None, "at the limit"), (3, "Cy")])
    assert read_table_rows(
        spark, warehouse.name(quarantine_spec(HIRES))
    ) == to_multiset([("2", "Bo", None, "7.5", None, FEBRUARY)])
    assert read_table_rows(
        spark, warehouse.name(CHECK_RESULTS), "conclusion"
    ) == to_multiset([("True",), ("False",), ("True",)])
    assert hires.runs() == to_multiset(
        [("gate", "Success", 3, 2), ("gate", "Success", 2, 1)]
    )


def test_quality_gate_validates_each_batch_once_after_standard_merge_and_crash(
    spark, warehouse, hires, gate
):
    hires.add_batch(JANUARY, ("1", "Zoe"), ("2", "Bo"))
    hires.add_batch(FEBRUARY, ("x", "held"))
    hires.add_batch(MARCH, ("1", "Ana"), (None, "keyless"))
    hires.merge()
    with killed_at(versions, "finish_version"):
        gate()
    assert [gate().count(), gate().count()] == [2, 0]
    assert hires.names() == to_multiset([(1, "Ana"), (2, "Bo"), (None, "keyless")])
    assert [
        read_table_rows(spark, warehouse.name(spec)).total()
        for spec in (CHECK_RESULTS, quarantine_spec(HIRES))
    ] == [3, 1]


@pytest.mark.usefixtures("unfriendly")
def test_silver_bucketing_survives_hot_keys_crashes_and_restarts(
    spark, warehouse, hires
):
    initial_rows = [
        *((key, "old") for key in range(20)),
        *[(7, "old"), (None, "keyless")] * 10,
    ]
    hires.add_silver(*initial_rows)
    hires.add_batch(JANUARY, ("7", "Ana"), ("8", "Di"), ("500", "Bo"), (None, "Cy"))
    assert bucket_silver(spark, HIRES, hires.silver, 4) == 40
    with killed_at(versions, "finish_version"):
        hires.merge()
    assert hires.names() == to_multiset(initial_rows)
    assert hires.merge() == MergeCounts(4, 0, updated=12, inserted=2, kept=28)

    hires.add_silver((600, "appended"))
    hires.add_batch(FEBRUARY, ("500", "Ed"), ("600", "Flo"))
    silver_table = replace(
        warehouse, database=f"{warehouse.database}_restarted"
    ).create(spark, silver_of(HIRES))
    assert Table(spark, silver_table).buckets == BucketSpec(4, ["id"])
    assert (
        merge(
            spark, hires.bronze, silver_table, HIRES.name, "merge", hires.log
        ).inserted
        == 0
    )
    updated_rows = [
        (key, {7: "Ana", 8: "Di"}.get(key, name)) for key, name in initial_rows
    ]
    assert read_table_rows(spark, silver_table, "id", "name") == to_multiset(
        [*updated_rows, (None, "Cy"), (500, "Ed"), (600, "Flo")]
    )


def test_sliced_merge_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, warehouse, hires
):
    hires.add_silver(*((key * 1000, "old") for key in range(100)), (7000, "again"))
    hires.add_batch(JANUARY, ("7000", "Ana"), ("7001", "Bo"), ("7002", "Cy"))
    partitioned_table = warehouse.create(
        spark, slices.sliced_spec(silver_of(HIRES), 16)
    )
    assert slices.fill_slices(spark, HIRES, hires.silver, partitioned_table) == 101
    files_before = list_data_files(spark, partitioned_table)

    run_merge = partial(
        slices.merge_into_slices,
        spark,
        hires.bronze,
        partitioned_table,
        HIRES.name,
        "merge",
        hires.log,
    )
    with killed_in_overwrite(partitioned_table):
        run_merge()
    assert read_table_rows(spark, partitioned_table).total() < 101
    assert (
        len(run_merge())
        == len(files_before - list_data_files(spark, partitioned_table))
        == 1
    )
    assert hires.runs() == to_multiset([("merge", "Success", 3, 4)])

    hires.merge()
    assert read_table_rows(spark, partitioned_table, *HIRES.columns) == read_table_rows(
        spark, hires.silver
    )


def test_merges_reject_incompatible_partitioning(spark, warehouse, hires):
    hires.add_batch(JANUARY, ("7", "Ana"))
    partitioned_table = warehouse.create(spark, slices.sliced_spec(silver_of(HIRES), 4))
    with pytest.raises(ValueError, match="is partitioned"):
        merge(spark, hires.bronze, partitioned_table, HIRES.name, "merge", hires.log)
    with pytest.raises(ValueError, match="is not partitioned"):
        hires.merge(slices.merge_into_slices)
