"""Tests for pipeline stages with user-created tables, one schema per layer, and schema evolution."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from uuid import uuid4

import pytest

from hireforge.feeds import HIRES, JOBS
from hireforge.plans.checks import run_checks
from hireforge.plans.deliveries import load_deliveries
from hireforge.plans.full_run import run_all_stages
from hireforge.plans.ingest import ingest
from hireforge.plans.merge import merge, merge_since_last_success
from hireforge.plans.setup import add_declared_columns
from hireforge.sources.tables import Table
from hireforge.warehouse import TEXT, CHECK_RESULTS, LayeredWarehouse
from tests.support.frames import FEBRUARY, JANUARY, to_multiset, read_table_rows
from tests.support.jobs import list_data_files


@pytest.mark.usefixtures("unfriendly")
@pytest.mark.parametrize("file_format", ["orc", "parquet"])
def test_stages_preserve_format_and_types_of_user_created_tables(
    spark, warehouse, landing, file_format
):
    bronze, silver, log = (
        f"{warehouse.database}.own_{name}" for name in ("bronze", "silver", "log")
    )
    partition_clause = "PARTITIONED BY (process_date TIMESTAMP)"
    spark.sql(
        f"CREATE TABLE {bronze} (id STRING, jobs STRING) USING {file_format} {partition_clause}"
    )
    spark.sql(f"CREATE TABLE {silver} (id INT, jobs STRING) USING {file_format}")
    spark.sql(
        f"CREATE TABLE {log} (task_name STRING, status STRING, error_msg STRING, start_date TIMESTAMP,"
        f" end_date TIMESTAMP, source_count INT, target_count INT) USING {file_format}"
    )
    # The second timestamp falls in a DST gap in the session time zone.
    batches = {
        datetime(2021, 1, 1): ("1,Clerk", "2,Welder"),
        datetime(2021, 3, 14, 2, 30): ("1,Teller",),
    }
    for batch_time, lines in batches.items():
        path = landing.land(batch_time, *lines, feed=JOBS.name)
        ingest(spark, path, JOBS.name, bronze, "ingest", log, batch_time=batch_time)
        assert merge(spark, bronze, silver, JOBS.name, "merge", log).source_rows == len(
            lines
        )

    assert (
        merge_since_last_success(
            spark, bronze, silver, JOBS.name, "merge", log
        ).source_rows
        == 0
    )
    assert read_table_rows(spark, silver) == to_multiset([(1, "Teller"), (2, "Welder")])
    check_results = run_checks(
        spark, {JOBS: bronze}, {JOBS: silver}, warehouse.name(CHECK_RESULTS)
    )
    assert all(result.passed for result in check_results)
    assert Table(spark, bronze).partitions() == list(batches)
    assert (
        spark.sql(f"SELECT min(unix_seconds(process_date)) FROM {bronze}").first()[0]
        == 1609459200
    )
    assert {Table(spark, name).format for name in (bronze, silver, log)} == {
        file_format
    }


def test_layered_warehouse_uses_one_schema_per_layer(spark, landing, tmp_path):
    prefix = f"spark_catalog.test_{uuid4().hex}_"
    for feed, line in {
        "hired_employees": "1,Ana,2021-05-01,1,1",
        "departments": "1,Sales",
        "jobs": "1,Clerk",
    }.items():
        landing.land(JANUARY, line, feed=feed)
    run_all_stages(
        spark, LayeredWarehouse(prefix, str(tmp_path / "layers")), str(landing)
    )
    assert read_table_rows(
        spark, f"{prefix}gold.employees_hired_by_quarter"
    ) == to_multiset([("Sales", "Clerk", 0, 1, 0, 0)])
    assert spark.table(f"{prefix}bronze.jobs").dtypes[-1] == (
        "process_date",
        "timestamp",
    )
    assert read_table_rows(spark, f"{prefix}gold.qc_table", "tables").total() == 3


def test_evolved_feed_accepts_old_and_new_schemas_without_rewriting_files(
    spark, warehouse, hires, landing
):
    hires.add_batch(JANUARY, ("1", "Ana"))
    hires.add_silver((1, "Ana"))
    files_before = list_data_files(spark, hires.bronze)
    evolved_feed = HIRES.with_column("remark", TEXT)
    for _ in range(2):
        add_declared_columns(spark, evolved_feed, hires.bronze, hires.silver)
    landing.land(FEBRUARY, "2,Bo,2021,1,1", "3,Cy,2021,1,1,part time,dropped")
    load_deliveries(spark, replace(warehouse, feeds=(evolved_feed,)), str(landing))
    assert read_table_rows(spark, hires.silver, "id", "remark") == to_multiset(
        [(1, None), (2, None), (3, "part time")]
    )
    assert files_before < list_data_files(spark, hires.bronze)
