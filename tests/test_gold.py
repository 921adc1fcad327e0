"""Tests for the gold marts on hand-crafted cases, and for the jobs that write them."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from hireforge.feeds import DEPARTMENTS, HIRES, JOBS
from hireforge.marts.above_mean import (
    departments_above_mean,
    departments_above_mean_in_year,
)
from hireforge.marts.quarters import hires_by_quarter
from hireforge.plans import gold
from hireforge.sources.tables import Table
from hireforge.warehouse import DEPARTMENTS_ABOVE_MEAN, HIRES_BY_QUARTER
from tests.support.frames import JANUARY, to_multiset, create_df, read_table_rows
from tests.support.jobs import list_data_files, killed_at


@pytest.fixture
def silver(warehouse, hires):
    hires.add_lookups()
    hires.add_silver(
        (1, "Ana", "2021-01-05", 1, 1),
        (2, "Bo", "2021-05-05", 1, 2),
        (3, "Cy", "2021-12-31", 2, 1),
        (4, "Di", "2020-08-01", 2, 1),
        (5, "Ed", "pending", 2, 2),
    )
    return gold.SilverTables.of(warehouse)


@pytest.fixture
def marts(warehouse):
    return warehouse.name(HIRES_BY_QUARTER), warehouse.name(DEPARTMENTS_ABOVE_MEAN)


def create_silver_hires_df(spark, *rows):
    return create_df(spark, [(None, None, *row) for row in rows], HIRES.silver_schema)


def test_quarter_mart_groups_by_name_and_drops_unmatched_hires(spark):
    departments_df = create_df(
        spark,
        [(1, "Sales"), (2, "Sales"), (3, None), (3, None)],
        DEPARTMENTS.silver_schema,
    )
    included_rows = [
        ("2021-03-31T23:59:59-05:00", 1, 1),
        ("2021-04-01", 2, 1),
        ("2021-12", 3, 1),
    ]
    excluded_rows = [
        ("2021", None, 1),
        ("2021", 9, 1),
        ("2021", 1, None),
        ("2021", 1, 9),
        ("bad", 1, 1),
        ("2020", 1, 1),
    ]
    jobs_df = create_df(spark, [(1, "Clerk")], JOBS.silver_schema)
    mart_df = hires_by_quarter(
        create_silver_hires_df(spark, *included_rows, *excluded_rows),
        departments_df,
        jobs_df,
    )
    assert to_multiset(mart_df) == to_multiset(
        [("Sales", "Clerk", 1, 1, 0, 0), (None, "Clerk", 0, 0, 0, 2)]
    )


def test_above_mean_compares_all_time_hires_to_single_year_mean(spark):
    departments_df = create_df(
        spark,
        [(1, "At the mean"), (2, "Above"), (3, "Long ago")],
        DEPARTMENTS.silver_schema,
    )
    # The null department counts as its own group, so the mean is (2 + 3 + 1) / 3.
    rows_2021 = [("2021", department_id, 9) for department_id in (1, 1, 2, 2, 2, None)]
    hires_df = create_silver_hires_df(
        spark, *rows_2021, ("2021", 1, None), *[("2016", 3, 1)] * 4
    )
    assert to_multiset(departments_above_mean(hires_df, departments_df)) == to_multiset(
        [(2, "Above", 3), (3, "Long ago", 4)]
    )
    assert to_multiset(
        departments_above_mean_in_year(hires_df, departments_df)
    ) == to_multiset([(2, "Above", 3, 2.0)])
    assert departments_above_mean(hires_df, departments_df, year=1999).isEmpty()


def test_load_overwrites_both_marts_with_sorted_rows(spark, hires, silver, marts):
    assert gold.load_gold(spark, silver, *marts, "earlier", hires.log, year=2020) == 3
    assert gold.load_gold(spark, silver, *marts, "load", hires.log) == 5
    by_quarter, above_mean = (
        [tuple(row) for row in spark.table(name).collect()] for name in marts
    )
    assert by_quarter == [
        ("Legal", "Clerk", 0, 0, 0, 1),
        ("Sales", "Analyst", 0, 1, 0, 0),
        ("Sales", "Clerk", 1, 0, 0, 0),
    ]
    assert above_mean == [(2, "Legal", 3), (1, "Sales", 2)]
    assert hires.runs() == to_multiset(
        [("earlier", "Success", 3, 3), ("load", "Success", 5, 5)]
    )


def test_second_mart_is_skipped_when_first_fails(spark, hires, silver, marts):
    with pytest.raises(AnalysisException):
        gold.load_gold(
            spark, silver._replace(jobs="missing"), *marts, "load", hires.log
        )
    assert not read_table_rows(spark, marts[1])
    assert spark.table(hires.log).first().error_msg.startswith("Error in Query 1: ")


def test_first_mart_is_preserved_when_second_fails(spark, hires, silver, marts):
    with pytest.raises(AnalysisException):
        gold.load_gold(spark, silver, marts[0], "missing", "load", hires.log)
    assert read_table_rows(spark, marts[0]).total() == 3
    assert hires.runs() == to_multiset([("load", "ERROR", 3, 3)])
    assert spark.table(hires.log).first().error_msg.startswith("Error in Query 2: ")


def test_reload_overwrites_only_requested_year_partitions(spark, warehouse, silver):
    mart_table = warehouse.create(spark, gold.HIRES_BY_YEAR)
    assert gold.load_quarter_mart_years(spark, silver, mart_table) == 4
    files_before = list_data_files(spark, mart_table, "hire_year=2020")
    Table(spark, silver.hires).replace(create_silver_hires_df(spark, ("2022", 1, 1)))
    gold.load_quarter_mart_years(spark, silver, mart_table, [2021, 2022])
    assert read_table_rows(spark, mart_table, "hire_year", "department") == to_multiset(
        [(2020, "Legal"), (2022, "Sales")]
    )
    assert list_data_files(spark, mart_table, "hire_year=2020") == files_before


def test_export_overwrites_all_partitions(spark, warehouse, silver):
    export_table = warehouse.create(spark, gold.HIRE_DETAILS)
    assert gold.export_hire_details(spark, silver, export_table) == 5
    assert Table(spark, export_table).partitions() == ["2020", "2021", "undated"]
    Table(spark, silver.hires).replace(create_silver_hires_df(spark, ("2021", 1, 9)))
    gold.export_hire_details(spark, silver, export_table)
    assert read_table_rows(
        spark, export_table, "hire_year", "department", "jobs"
    ) == to_multiset([(2021, "Sales", None)])


@pytest.mark.parametrize("stopped_before_silver", [False, True])
def test_incremental_refresh_matches_full_reload(
    spark, hires, silver, marts, stopped_before_silver
):
    gold.load_quarter_mart(spark, silver, marts[0])
    hires.add_batch(
        JANUARY,
        ("1", "Ana", "2021-01-05", "2", "2"),
        ("6", "Flo", "2021-07-01", "2", "1"),
    )
    refresh = partial(
        gold.merge_and_refresh_quarter_mart,
        spark,
        hires.bronze,
        silver,
        marts[0],
        "merge",
        hires.log,
    )
    if stopped_before_silver:
        with killed_at(
            Table, "replace", when=lambda table, *_: table.name == silver.hires
        ):
            refresh()
    assert to_multiset(refresh()) == to_multiset(
        [
            ("Sales", "Clerk", 0, 0, 0, 0, "delete"),
            ("Legal", "Analyst", 1, 0, 0, 0, "insert"),
            ("Legal", "Clerk", 0, 0, 1, 1, "update"),
        ]
    )
    assert read_table_rows(spark, marts[0]) == to_multiset(
        hires_by_quarter(*silver.read(spark))
    )
