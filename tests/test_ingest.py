"""Tests for setup and for ingesting landed files into bronze. All files and personal data are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from hireforge.feeds import HIRES, JOBS, UnknownFeedError
from hireforge.functions.times import warehouse_now
from hireforge.plans import screening
from hireforge.plans.ingest import ingest, ingest_deliveries
from hireforge.plans.setup import set_up
from hireforge.sources.landing import HiddenFileError, list_deliveries
from hireforge.sources.tables import Table
from hireforge.warehouse import CHECK_RESULTS
from tests.support.frames import (
    FEBRUARY,
    JANUARY,
    MARCH,
    to_multiset,
    append_rows,
    settings,
    read_table_rows,
)
from tests.support.jobs import killed_at


def test_setup_truncates_check_results_and_preserves_other_tables(
    spark, warehouse, hires
):
    hires.add_batch(JANUARY, ("1", "Ana"))
    hires.merge()
    append_rows(
        spark,
        warehouse.name(CHECK_RESULTS),
        [("Check", "Scope", "2022-01-01 00:00:00", "{}", "True")],
    )
    set_up(spark, warehouse)
    assert (
        len(
            [
                table
                for table in spark.catalog.listTables(warehouse.database)
                if not table.isTemporary
            ]
        )
        == 10
    )
    assert not read_table_rows(spark, warehouse.name(CHECK_RESULTS))
    assert [
        read_table_rows(spark, name).total()
        for name in (hires.bronze, hires.silver, hires.log)
    ] == [1, 1, 1]


def test_ingests_records_as_strings_in_one_batch_with_current_timestamp(
    spark, hires, landing
):
    path = landing.land(
        JANUARY, '007,"",2021,,5', "", "3,Bo", '4,"Paz, Ana", x ,1,2,extra'
    )
    start_time = warehouse_now()
    assert (
        ingest(spark, path, "Hired_Employees", hires.bronze, "ingest", hires.log) == 3
    )
    assert read_table_rows(spark, hires.bronze, *HIRES.columns) == to_multiset(
        [
            ("007", None, "2021", None, "5"),
            ("3", "Bo", None, None, None),
            ("4", "Paz, Ana", " x ", "1", "2"),
        ]
    )
    (batch_time,), (run,) = (
        Table(spark, hires.bronze).partitions(),
        spark.table(hires.log).collect(),
    )
    assert start_time <= run.start_date <= batch_time <= run.end_date <= warehouse_now()
    assert (run.status, run.error_msg, run.source_count, run.target_count) == (
        "Success",
        "All run OK",
        3,
        3,
    )


def test_ingest_has_no_field_limit_and_drops_lines_with_only_control_characters(
    spark, hires, landing
):
    path = landing.land(
        JANUARY,
        "1,a,b,c,d" + ",x" * 300_000,
        '"2","a,",b,"c","d"' + ',"x"' * 300_000,
        "\x7f",
    )
    assert ingest(spark, path, HIRES.name, hires.bronze, "ingest", hires.log) == 2
    assert read_table_rows(spark, hires.bronze, *HIRES.columns) == to_multiset(
        [("1", "a", "b", "c", "d"), ("2", "a,", "b", "c", "d")]
    )


@pytest.mark.parametrize(
    "name", ["_x.csv", ".x.csv", "x.csv._COPYING_", "_folder/x.csv"]
)
def test_hidden_file_fails_its_delivery(spark, hires, landing, name):
    landing.land(JANUARY, "1,Ana")
    landing.land(JANUARY, name="_SUCCESS")
    assert (
        ingest(spark, landing.of(), HIRES.name, hires.bronze, "ingest", hires.log) == 1
    )
    landing.land(JANUARY, "2,Bo", name=name)
    with pytest.raises(HiddenFileError, match=name):
        ingest(
            spark, f"{landing.of()}/*", HIRES.name, hires.bronze, "ingest", hires.log
        )
    with pytest.raises(HiddenFileError, match=name):
        screening.read_lines(spark, landing.of())
    assert hires.runs() == to_multiset(
        [("ingest", "Success", 1, 1), ("ingest", "ERROR", 0, 0)]
    )


def test_rerun_appends_same_file_as_new_batch(spark, hires, landing):
    path = landing.land(JANUARY, "1,Ana")
    for batch_time in (JANUARY, FEBRUARY):
        ingest(
            spark,
            path,
            HIRES.name,
            hires.bronze,
            "ingest",
            hires.log,
            batch_time=batch_time,
        )
    assert read_table_rows(spark, hires.bronze, "id", "process_date") == to_multiset(
        [("1", JANUARY), ("1", FEBRUARY)]
    )


@pytest.mark.parametrize(
    ("feed_name", "error", "message"),
    [
        ("cost_centres", UnknownFeedError, "Error in schema: Invalid file parameter"),
        (HIRES.name, AnalysisException, "Error reading Source: "),
    ],
)
def test_failure_is_logged_and_reraised(
    spark, hires, landing, feed_name, error, message
):
    with pytest.raises(error):
        ingest(
            spark, f"{landing}/missing", feed_name, hires.bronze, "ingest", hires.log
        )
    assert hires.runs() == to_multiset([("ingest", "ERROR", 0, 0)])
    assert spark.table(hires.log).first().error_msg.startswith(message)


def test_unknown_feed_fails_only_its_own_delivery(spark, warehouse, hires, landing):
    landing.land(JANUARY, "1,Travel", feed="cost_centres")
    landing.land(FEBRUARY, "1,Clerk", feed="JOBS")
    ingest_deliveries(spark, warehouse, list_deliveries(spark, str(landing)))
    assert read_table_rows(spark, warehouse.bronze(JOBS.name)) == to_multiset(
        [("1", "Clerk", FEBRUARY)]
    )
    assert hires.runs() == to_multiset(
        [("ingest_cost_centres", "ERROR", 0, 0), ("ingest_jobs", "Success", 1, 1)]
    )


@pytest.mark.usefixtures("unfriendly")
def test_line_numbers_are_preserved_across_file_splits(spark, landing):
    lines = [f"line {index}" if index % 7 else "" for index in range(300)]
    file_name = "two words + 100%.csv"
    landing.land(JANUARY, *lines, name=file_name)
    landing.land(FEBRUARY, "only")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = to_multiset(screening.read_lines(spark, landing.of()))
    expected = [
        (file_name, JANUARY, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert actual == to_multiset([*expected, ("Hires.csv", FEBRUARY, 1, "only")])


def test_ingests_valid_lines_and_quarantines_malformed_lines(
    spark, warehouse, hires, landing
):
    landing.land(
        JANUARY,
        ",".join(HIRES.columns),
        '1,"Paz, Ana",2021,1,1',
        "",
        "2,Bo",
        "x,Cy,2021,1,1",
    )
    quarantine_table = warehouse.create(spark, screening.REJECTED_LINES)
    lines_df = screening.read_lines(spark, landing.of())
    screening.ingest_valid_lines(
        lines_df, HIRES, hires.bronze, quarantine_table, "ingest", hires.log
    )
    assert read_table_rows(spark, hires.bronze) == to_multiset(
        [("1", "Paz, Ana", "2021", "1", "1", JANUARY)]
    )
    assert read_table_rows(spark, quarantine_table, "line_no", "reason") == to_multiset(
        [(1, "header"), (4, "field_count"), (5, "bad_id")]
    )
    assert hires.runs() == to_multiset([("ingest", "Success", 4, 1)])


def test_duplicate_files_are_skipped_across_runs_and_crashes(
    spark, warehouse, hires, landing
):
    seen_files_table = warehouse.create(spark, screening.SEEN_FILES)

    def run_ingest():
        lines_df = screening.read_lines(spark, landing.of())
        return screening.ingest_new_files(
            lines_df, HIRES, hires.bronze, seen_files_table, "ingest", hires.log
        )

    landing.land(FEBRUARY, "1,Ana", "2,Bo")
    with killed_at(Table, "append_once"):
        run_ingest()
    landing.land(JANUARY, "1,Ana", "2,Bo", name="backdated.csv")
    landing.land(MARCH, "2,Bo", "1,Ana", name="reordered.csv")
    assert [run_ingest(), run_ingest()] == [4, 0]
    assert read_table_rows(spark, hires.bronze, "process_date") == to_multiset(
        [(FEBRUARY,), (MARCH,)] * 2
    )
    assert read_table_rows(
        spark, seen_files_table, "file_name", "original_name"
    ) == to_multiset(
        [
            ("Hires.csv", "Hires.csv"),
            ("backdated.csv", "Hires.csv"),
            ("reordered.csv", "reordered.csv"),
        ]
    )
