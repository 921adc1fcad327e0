"""Regression tests for the physical plan properties that keep the jobs fast on large tables."""

from __future__ import annotations

import re

import pytest

from hireforge.feeds import DEPARTMENTS, HIRES, JOBS
from hireforge.folder import HIRE_FILE_LINES, TableFolder
from hireforge.marts.details import hire_details
from hireforge.marts.quarters import hires_by_quarter
from hireforge.operators.batches import filter_latest_batch
from hireforge.operators.dedup import get_latest_records
from hireforge.operators.sizes import TableSize
from hireforge.operators.upsert import upsert
from hireforge.plans.buckets import bucket_silver
from hireforge.plans.merge import newest_batch, upsert_into
from hireforge.quality.lines import validate_lines
from hireforge.quality.parity import summarize_layers
from hireforge.sources.tables import Table
from tests.support.frames import (
    FEBRUARY,
    JANUARY,
    create_df,
    get_physical_plan,
    settings,
)


@pytest.fixture
def tables(spark, sample_folder):
    return TableFolder(spark, sample_folder)


@pytest.fixture
def star(tables):
    return [tables.silver(feed) for feed in (HIRES, DEPARTMENTS, JOBS)]


def find_file_scans(plan, table_name):
    return [
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    ]


def test_latest_batch_uses_partition_pruning(spark, hires):
    hires.add_batch(JANUARY, ("1",))
    hires.add_batch(FEBRUARY, ("2",))
    bronze_table = Table(spark, hires.bronze)
    assert re.search(
        r"PartitionFilters: \[[^\]]*process_date#\d+ = 2022-02-01",
        get_physical_plan(newest_batch(bronze_table)),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*process_date#\d+ = Subquery",
        get_physical_plan(filter_latest_batch(bronze_table.read())),
    )


def test_deduplication_uses_partial_aggregation_before_single_shuffle(tables):
    post_shuffle, pre_shuffle = get_physical_plan(
        get_latest_records(tables.bronze(HIRES), HIRES.keys)
    ).split("Exchange")
    assert "partial_max" in pre_shuffle
    assert "Window" not in post_shuffle


def test_small_upsert_does_not_shuffle_target_rows(spark, tables):
    source_df = create_df(spark, [(1, "Ana", "2021", 1, 1)], HIRES.silver_schema)
    plan = get_physical_plan(
        upsert(tables.silver(HIRES), source_df, HIRES.keys, source_is_unique=True)
    )
    full_scan, key_scan = find_file_scans(plan, "silver_hired_employees")
    assert "Exchange" not in plan[: plan.index(full_scan)]
    assert key_scan.endswith("ReadSchema: struct<id:bigint>")


def test_large_upsert_into_bucketed_table_shuffles_only_source(spark, hires):
    hires.add_silver((1, "Zoe"), (2, "Bo"))
    bucket_silver(spark, HIRES, hires.silver, 4)
    silver_table = Table(spark, hires.silver)
    source_df = create_df(spark, [(1, "Ana", "2021", 1, 1)], HIRES.silver_schema)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            upsert_into(
                silver_table,
                silver_table.read(),
                source_df,
                HIRES.keys,
                TableSize(1 << 40, 1 << 40),
            )[0]
        )
    (scan,) = find_file_scans(plan, "silver_hired_employees")
    assert "Bucketed: true" in scan
    assert "Exchange" not in plan[: plan.index(scan)] and plan.count("Exchange") == 1


def test_quarter_mart_scans_three_columns_once_and_aggregates_before_join(star):
    plan = get_physical_plan(hires_by_quarter(*star))
    (scan,) = find_file_scans(plan, "silver_hired_employees")
    assert "StringContains(datetime,2021)" in scan
    assert scan.endswith(
        "ReadSchema: struct<datetime:string,department_id:bigint,job_id:bigint>"
    )
    assert (
        "partial_sum"
        in plan[plan.rindex("Join", 0, plan.index(scan)) : plan.index(scan)]
    )


def test_export_does_not_shuffle_hires(star):
    plan = get_physical_plan(hire_details(*star))
    (scan,) = find_file_scans(plan, "silver_hired_employees")
    assert "Exchange" not in plan[: plan.index(scan)]


def test_parity_checks_share_one_scan_per_table(tables):
    plan = get_physical_plan(
        summarize_layers(tables.bronze(HIRES), tables.silver(HIRES), HIRES.keys)
    )
    assert (
        len(find_file_scans(plan, "bronze_hired_employees"))
        == len(find_file_scans(plan, "silver_hired_employees"))
        == 1
    )


def test_filtering_on_reason_does_not_reparse_lines(tables):
    valid_df = validate_lines(tables.read(HIRE_FILE_LINES), HIRES).filter(
        "reason IS NULL"
    )
    assert get_physical_plan(valid_df).count("regexp_extract_all") == 1
