"""Tests for every CLI command on synthetic files. Each run starts with an empty catalog to simulate a new process."""

from __future__ import annotations

import inspect
import json
import shutil
from decimal import Decimal
from uuid import uuid4

import pytest

from hireforge.cli.commands import Commands
from hireforge.cli.main import build_parser, main
from hireforge.feeds import HIRES, JOBS, feeds_from_json
from hireforge.folder import TableFolder
from hireforge.plans.slices import sliced_spec
from hireforge.streaming import bronze, gold, monitors
from hireforge.warehouse import HIRES_BY_QUARTER, RUN_LOG, TEXT, silver_of
from tests.support.frames import FEBRUARY, JANUARY, MARCH, to_multiset
from tests.support.jobs import Landing


@pytest.fixture
def tables(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "root"))


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command, checks its exit code and returns its stdout."""

    def run_command(*args, exit_code=0):
        common_args = [
            "--root",
            str(tmp_path / "root"),
            "--database",
            f"cli_{uuid4().hex}",
        ]
        assert main([*common_args, *map(str, args)]) == exit_code
        return capsys.readouterr().out

    return run_command


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    """Return a directory containing a landing zone and the warehouse built from it by one full pipeline run."""
    base_dir = tmp_path_factory.mktemp("first_run")
    landing = Landing(base_dir / "Landing")
    landing.land(JANUARY, "1,Ana,2021-01-05,1,1", "2,Bo,2020-05-05,1,1")
    landing.land(JANUARY, "1,Sales", feed="departments")
    landing.land(JANUARY, "1,Clerk", feed="jobs")
    assert (
        main(
            [
                "--root",
                str(base_dir / "root"),
                "--database",
                "first_run",
                "run",
                str(landing),
            ]
        )
        == 0
    )
    return base_dir


@pytest.fixture
def loaded(first_run, tmp_path):
    """Copy `first_run` into `tmp_path`. A warehouse stores no absolute paths, so the copy remains valid."""
    shutil.copytree(first_run, tmp_path, dirs_exist_ok=True)


def test_help_lists_every_command():
    help_text = build_parser().format_help()
    command_names = [
        name
        for name, _ in inspect.getmembers(Commands, inspect.isfunction)
        if not name.startswith("_")
    ]
    assert all(f"\n    {name.replace('_', '-')}" in help_text for name in command_names)


@pytest.mark.usefixtures("loaded")
def test_individual_stage_commands(run, landing, tables):
    assert run("check", "--strict").count("passed") == 3
    assert (
        run("ingest", HIRES.name, landing.land(FEBRUARY, "3,Cy,2021-12-01,1,1"))
        == "Appended 1 rows\n"
    )
    run("check", "--strict", exit_code=1)
    assert "update" in run("refresh")
    assert to_multiset(tables.read(HIRES_BY_QUARTER)) == to_multiset(
        [("Sales", "Clerk", 1, 0, 0, 1)]
    )
    assert "source_rows=0" in run("merge", HIRES.name, "--catch-up")
    assert "updated=1" in run("merge", HIRES.name)
    assert run("gold", "--year", 2020) == "Wrote 2 rows\n"
    assert run("backfill") == "Wrote 2 rows\n"
    assert run("export") == run("history", HIRES.name) == "Wrote 3 rows\n"
    assert "ids_so_far" in run("key-growth")
    assert "silver_hired_employees/v00000001" in run("superseded")


@pytest.mark.usefixtures("loaded")
def test_maintenance_commands(run, landing, tables):
    run(
        "ingest",
        HIRES.name,
        landing.land(FEBRUARY, "1,faulty,2021,1,1"),
        "--batch",
        FEBRUARY,
    )
    assert "true" in run("gated-merge", HIRES.name)
    assert run("withdraw", HIRES.name, FEBRUARY) == "Withdrew 1 rows\n"
    assert to_multiset(tables.silver(HIRES).select("name")) == to_multiset(
        [("Ana",), ("Bo",)]
    )
    assert "rows_purged" in run("purge", HIRES.name, "--days", 0)
    assert run("collapse", HIRES.name) == "Collapsed 0 keys\n"
    assert "hires" in run("restore-lookups")
    assert (
        run("rebuild", HIRES.name)
        == run("fill-slices", HIRES.name, 4)
        == "Wrote 2 rows\n"
    )
    assert run("merge-slices", HIRES.name, 4) == "Rewrote 1 of 4 slices\n"
    assert run("bucket", HIRES.name, 4) == "Wrote 2 rows\n"
    assert run("erase-names", "2021-01-01").startswith(
        "Erased 2 names\nMay still hold names"
    )
    assert to_multiset(tables.silver(HIRES).select("name")) == to_multiset(
        [("Ana",), (None,)]
    )
    logged_tasks = {row.task_name for row in tables.read(RUN_LOG).collect()}
    assert {
        "withdraw_hired_employees",
        "purge_hired_employees",
        "restore_lookups",
    } <= logged_tasks


@pytest.mark.usefixtures("loaded")
def test_streaming_commands(run, landing, tables, tmp_path):
    run("ingest", HIRES.name, landing.land(MARCH, "2,Bo,2021-05-05,1,1"))
    stream_commands = {
        "stream-ingest": [HIRES.name, landing.of()],
        "stream-merge": [HIRES.name],
        "stream-distinct": [HIRES.name],
        "stream-mart": [],
        "stream-faults": [],
        "stream-alerts": [],
    }
    for command, args in stream_commands.items():
        run(command, *args, "--checkpoint", tmp_path / command)
    run("stream-merge", HIRES.name, "--slices", 4, "--checkpoint", tmp_path / "slices")
    assert to_multiset(
        tables.read(sliced_spec(silver_of(HIRES), 4)).select(*HIRES.columns)
    ) == to_multiset(tables.silver(HIRES))
    assert to_multiset(tables.silver(HIRES).select("datetime")) == to_multiset(
        [("2021-01-05",), ("2021-05-05",)]
    )
    assert to_multiset(tables.read(gold.LIVE_HIRES_BY_QUARTER)) == to_multiset(
        [("Sales", "Clerk", 1, 1, 0, 0)]
    )
    populated_specs = (
        bronze.streaming_bronze_spec(HIRES),
        bronze.distinct_records_spec(HIRES),
        monitors.DAILY_FAULTS,
    )
    assert [
        tables.read(spec).count()
        for spec in (*populated_specs, monitors.FAILURE_ALERTS)
    ] == [3, 3, 2, 0]


def test_ingest_commands_skip_malformed_rows_or_already_loaded_data(run, landing):
    landing.land(JANUARY, "1,Ana,2021,1,1", "broken")
    assert run("ingest-sound", HIRES.name, landing.of()) == "Appended 1 rows\n"
    assert [run("ingest-new", HIRES.name, landing.of()) for _ in range(2)] == [
        "Appended 2 rows\n",
        "Appended 0 rows\n",
    ]


@pytest.mark.usefixtures("loaded")
def test_dry_run_does_not_modify_warehouse(spark, run, tmp_path):
    files_before = set((tmp_path / "root").rglob("*"))
    run("report", "merge_hired_employees", "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    assert "Sales" in run("report", "top_jobs_per_department")
    assert set((tmp_path / "root").rglob("*")) == files_before


def test_new_feed_requires_only_config(run, landing, tables, tmp_path):
    config_path = tmp_path / "feeds.json"
    config_path.write_text(
        json.dumps(
            [
                {
                    "name": "offices",
                    "columns": "id INT, rent DECIMAL(8,2)",
                    "keys": ["id"],
                }
            ]
        )
    )
    landing.land(JANUARY, "01,1200.005", feed="offices")
    run("--feeds", config_path, "setup")
    assert "'sil_offices_count': 1" in run("--feeds", config_path, "run", landing)
    assert to_multiset(
        tables.silver(*feeds_from_json(config_path.read_text()))
    ) == to_multiset([(1, Decimal("1200.01"))])


def test_adds_column_to_existing_feed_in_layered_warehouse(
    run, landing, tables, tmp_path
):
    layer_args = ("--layers-in", f"spark_catalog.cli_{uuid4().hex}_")
    config_path = tmp_path / "feeds.json"
    config_path.write_text(
        json.dumps(
            [
                {
                    "name": "jobs",
                    "columns": "id LONG, jobs STRING, grade STRING",
                    "keys": ["id"],
                }
            ]
        )
    )
    run(*layer_args, "setup")
    for command in (
        ["add-columns", "jobs"],
        ["ingest", "jobs", landing.land(JANUARY, "1,Clerk,B")],
        ["load"],
    ):
        run(*layer_args, "--feeds", config_path, *command)
    assert to_multiset(tables.silver(JOBS.with_column("grade", TEXT))) == to_multiset(
        [(1, "Clerk", "B")]
    )
