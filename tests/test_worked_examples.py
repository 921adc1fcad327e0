"""Test each report on a small synthetic dataset against hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from hireforge.folder import HIRE_FILE_LINES
from hireforge.reports import REPORTS
from hireforge.warehouse import core_table_specs
from tests.support.frames import (
    FEBRUARY,
    JANUARY,
    MARCH,
    create_arrow_table,
    to_multiset,
)

HIRES = "hired_employees"
TABLE_ALIASES = {"bronze_hired_employees": "bronze", "silver_hired_employees": "silver"}
LOOKUP_ROWS = {
    "silver_departments": [(1, "Sales"), (2, None)],
    "silver_jobs": [(1, "Clerk"), (2, "Analyst")],
}


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given tables, leaving all others empty. Floats are rounded to six decimal places."""

    def run_report(name, **tables):
        for spec in (*core_table_specs(), HIRE_FILE_LINES):
            rows = tables.pop(TABLE_ALIASES.get(spec.name, spec.name), [])
            pq.write_table(
                create_arrow_table(rows, spec.schema), tmp_path / f"{spec.name}.parquet"
            )
        assert not tables
        rows = REPORTS[name](spark, str(tmp_path)).collect()
        return to_multiset(
            [round(value, 6) if isinstance(value, float) else value for value in row]
            for row in rows
        )

    return run_report


def at(seconds):
    return JANUARY + timedelta(seconds=seconds)


def run(task, start, end, rows_read=0, rows_written=0):
    return task, "Success", "All run OK", at(start), at(end), rows_read, rows_written


def make_error_log_row(task, start, end, message="made up"):
    return task, "ERROR", message, at(start), at(end), 99, 0


def make_hire_row(key, name=None, hired=None, department=None, job=None):
    return key, name, hired, department, job


def make_bronze_row(batch_time, *args, **kwargs):
    return *make_hire_row(*args, **kwargs), batch_time


def test_run_health_by_task(report):
    february_offset = (FEBRUARY - JANUARY).total_seconds()
    log = [run("a", 0, 10, 5, 4)] * 2 + [
        run("a", 20, 50, 1, 1),
        run("a", 60, 55, 2, 2),
        make_error_log_row("a", 70, 80),
    ]
    assert report(
        "run_health_by_task",
        run_log=[
            *log,
            run("a", february_offset, february_offset),
            make_error_log_row("b", 0, 1),
        ],
    ) == to_multiset(
        [
            ("a", date(2022, 1, 1), 4, 1, 8, 7, 20.0, 30.0),
            ("a", date(2022, 2, 1), 1, 0, 0, 0, 0.0, 0.0),
            ("b", date(2022, 1, 1), 1, 1, 0, 0, None, None),
        ]
    )


def test_run_errors_by_step(report):
    log = [make_error_log_row("a", 0, 1, " Merge : lost 12 of 345: x\nat 1")] * 2
    log += [
        make_error_log_row("b", 5, 6, "Merge: lost 9 of 9: x"),
        make_error_log_row("a", 7, 8, "no colon 3"),
        run("a", 9, 10),
    ]
    assert report("run_errors_by_step", run_log=log) == to_multiset(
        [
            ("Merge", "lost # of #: x", 2, 2, at(0), at(5)),
            ("no colon 3", "", 1, 1, at(7), at(7)),
        ]
    )


def test_run_failure_streaks(report):
    log = [
        make_error_log_row("a", 0, 1),
        make_error_log_row("a", 0, 1),
        run("a", 2, 3),
        make_error_log_row("a", 2, 3),
        make_error_log_row("a", 10, 11),
    ]
    assert report("run_failure_streaks", run_log=log) == to_multiset(
        [("a", 1, 2, at(0), at(3), 3.0), ("a", 2, 1, at(10), None, None)]
    )


def test_run_overlaps(report):
    log = [
        run("a", 0, 10),
        make_error_log_row("a", 0, 10),
        run("a", 5, 20),
        run("a", 5, 6),
        run("a", 20, 30),
        run("a", 7, 7),
    ]
    assert report("run_overlaps", run_log=[*log, run("b", 0, 100)]) == to_multiset(
        [
            ("a", at(0), at(10), 2, at(5)),
            ("a", at(5), at(20), 2, at(5)),
            ("a", at(5), at(6), 2, at(5)),
        ]
    )


def test_run_volume_anomalies(report):
    log = [
        run("a", second, second, rows_read)
        for second, rows_read in enumerate([10] * 4 + [20] * 4 + [45, 61, 6])
    ]
    assert report(
        "run_volume_anomalies", run_log=[*log, make_error_log_row("a", 8, 9)]
    ) == to_multiset(
        [("a", at(9), at(9), 61, 20.0, "high"), ("a", at(10), at(10), 6, 20.0, "low")]
    )


def test_run_duration_model(report):
    log = [
        run("a", 0, 1, 0),
        run("a", 0, 3, 0),
        run("a", 0, 6, 10),
        run("a", 0, 8, 10),
        run("a", 9, 0, 5),
    ]
    log += [
        make_error_log_row("a", 0, 500),
        run("few", 0, 1, 1),
        run("few", 0, 2, 2),
        *(run("flat", 0, end) for end in (1, 2, 3)),
    ]
    assert report("run_duration_model", run_log=log) == to_multiset(
        [
            ("a", 4, 2.0, 0.5, 1.0, 0),
            ("few", 2, None, None, None, None),
            ("flat", 3, None, None, None, None),
        ]
    )


def test_run_delivery_lag(report):
    log = [
        run("ingest_jobs", 0, 10),
        run("ingest_jobs", 20, 30),
        run("ingest_jobs", 60, 65),
    ] * 2
    log += [
        run("north.merge_jobs", 12, 13),
        run("merge_jobs", 20, 25),
        run("merge_jobs", 30, 40),
    ]
    log += [
        make_error_log_row("merge_jobs", 70, 71),
        run("load_gold", 39, 45),
        run("load_gold", 40, 50),
    ]
    assert report("run_delivery_lag", run_log=log) == to_multiset(
        [
            ("", "jobs", at(10), "skipped", None, None, None),
            ("", "jobs", at(30), "merged", at(40), at(50), 20.0),
            ("", "jobs", at(65), "pending", None, None, None),
        ]
    )


def test_skipped_batches(report):
    bronze = [
        make_bronze_row(JANUARY, "1"),
        make_bronze_row(JANUARY, "2"),
        make_bronze_row(JANUARY, None),
        make_bronze_row(FEBRUARY, "01"),
        make_bronze_row(MARCH, "3"),
    ]
    february_offset, march_offset = (
        (timestamp - JANUARY).total_seconds() for timestamp in (FEBRUARY, MARCH)
    )
    log = [
        run(f"merge_{HIRES}", february_offset, march_offset),
        make_error_log_row(f"merge_{HIRES}", march_offset, march_offset),
        run("merge_jobs", 1, 2),
    ]
    assert report("skipped_batches", bronze=bronze, run_log=log) == to_multiset(
        [
            (HIRES, JANUARY, "skipped", None, 3, 1),
            (HIRES, FEBRUARY, "merged", FEBRUARY, 1, 1),
            (HIRES, MARCH, "pending", None, 1, 1),
        ]
    )


def test_qc_duplicate_keys(report):
    silver = [
        make_hire_row(1, "Ana"),
        make_hire_row(1, "Ana"),
        make_hire_row(1, "ana"),
        make_hire_row(2, "Bo"),
        make_hire_row(None),
        make_hire_row(None),
    ]
    assert report(
        "qc_duplicate_keys", silver=silver, silver_jobs=[(5, None), (5, "")]
    ) == to_multiset([(HIRES, 1, 3, 2), (HIRES, None, 2, 1), ("jobs", 5, 2, 2)])


def test_qc_count_parity(report):
    bronze = [
        make_bronze_row(JANUARY, key) for key in ("1", "01", "n/a", None, None)
    ] + [make_bronze_row(FEBRUARY, "1")]
    assert report(
        "qc_count_parity",
        bronze=bronze,
        silver=[make_hire_row(1), make_hire_row(1), make_hire_row(None)],
    ) == to_multiset(
        [
            (HIRES, 4, 3, False, 1, 1, 1),
            ("departments", 0, 0, True, 0, 0, 0),
            ("jobs", 0, 0, True, 0, 0, 0),
        ]
    )


def test_qc_null_parity(report):
    bronze = [
        make_bronze_row(JANUARY, "1", "Old", "2021"),
        make_bronze_row(FEBRUARY, "1", None),
        make_bronze_row(FEBRUARY, "1", "", None, "7.0", "2"),
    ]
    actual = report(
        "qc_null_parity", bronze=bronze, silver=[make_hire_row(1, "", job=2)]
    )
    lookup_columns = [
        ("departments", "id"),
        ("departments", "department"),
        ("jobs", "id"),
        ("jobs", "jobs"),
    ]
    assert actual == to_multiset(
        [
            (HIRES, "id", 0, 0, True),
            (HIRES, "name", 0, 0, True),
            (HIRES, "datetime", 1, 1, True),
        ]
        + [(HIRES, "department_id", 0, 1, False), (HIRES, "job_id", 0, 0, True)]
        + [(*column, 0, 0, True) for column in lookup_columns]
    )


def test_qc_cast_failures(report):
    bronze = [
        make_bronze_row(JANUARY, " +7 ", "Ana", "2020-02-29", str(2**63 - 1)),
        make_bronze_row(JANUARY, "7.0", "Bo", "2021-02-29"),
    ]
    assert report(
        "qc_cast_failures",
        bronze=bronze + [make_bronze_row(MARCH, None, job=str(2**63))] * 2,
    ) == to_multiset(
        [(JANUARY, "7.0", "id", "7.0"), (JANUARY, "7.0", "datetime", "2021-02-29")]
        + [(MARCH, None, "job_id", str(2**63))] * 2
    )


def test_qc_key_collisions(report):
    bronze = [
        make_bronze_row(JANUARY, key) for key in ("7", "7", " 7 ", "8", "8", "x", None)
    ] + [make_bronze_row(MARCH, "007")]
    assert report("qc_key_collisions", bronze=bronze) == to_multiset(
        [(HIRES, 7, 3, 4, " 7 ", "7")]
    )


def test_qc_conflicting_versions(report):
    bronze = [
        make_bronze_row(JANUARY, "1", "Ana", job="1"),
        make_bronze_row(JANUARY, "1", "Ana", job="01"),
        make_bronze_row(JANUARY, "01", None, job="2"),
    ]
    bronze += [make_bronze_row(JANUARY, "2", "Bo")] * 2 + [
        make_bronze_row(MARCH, "2", "Cy"),
        make_bronze_row(MARCH, None, "a"),
        make_bronze_row(MARCH, None, "b"),
    ]
    assert report("qc_conflicting_versions", bronze=bronze) == to_multiset(
        [(JANUARY, 1, 3, 2, "name,job_id")]
    )


def test_qc_orphan_references(report):
    silver = [make_hire_row(1, department=2, job=9)] * 2 + [
        make_hire_row(None, job=9),
        make_hire_row(3, department=8, job=1),
    ]
    bronze_jobs = [("9", "Welder", MARCH), ("09", None, FEBRUARY)]
    assert report(
        "qc_orphan_references", silver=silver, bronze_jobs=bronze_jobs, **LOOKUP_ROWS
    ) == to_multiset([("job_id", 9, 3, 1, FEBRUARY), ("department_id", 8, 1, 1, None)])


def test_qc_row_reconciliation(report):
    bronze = [
        make_bronze_row(JANUARY, "1", "Zoe"),
        make_bronze_row(MARCH, "1", "Ana"),
        make_bronze_row(MARCH, "1", "Al"),
        make_bronze_row(JANUARY, "2", "Bo"),
    ]
    bronze += [make_bronze_row(JANUARY, "3"), make_bronze_row(JANUARY, None)]
    silver = [
        make_hire_row(1, "Ana"),
        make_hire_row(2, "Bo"),
        make_hire_row(2, None, job=1),
        make_hire_row(4),
        make_hire_row(None, "keyless"),
    ]
    assert report("qc_row_reconciliation", bronze=bronze, silver=silver) == to_multiset(
        [
            (2, "different", 2, JANUARY, "name,job_id"),
            (3, "missing", 0, JANUARY, None),
            (4, "extra", 1, None, None),
        ]
    )


def test_qc_batch_profile(report):
    bronze = [
        make_bronze_row(JANUARY, "1", "É😀"),
        make_bronze_row(JANUARY, "1", None),
        make_bronze_row(MARCH, None, ""),
    ]
    all_null_columns = ("datetime", "department_id", "job_id")
    assert report("qc_batch_profile", bronze=bronze) == to_multiset(
        [
            (JANUARY, "id", 2, 0, 1, 1, 0.0, None),
            (JANUARY, "name", 2, 1, 1, 2, 0.5, None),
        ]
        + [
            (MARCH, "id", 1, 1, 0, None, 1.0, 0.0),
            (MARCH, "name", 1, 0, 1, 0, 0.0, 0.5),
        ]
        + [(JANUARY, name, 2, 2, 0, None, 1.0, None) for name in all_null_columns]
        + [(MARCH, name, 1, 1, 0, None, 1.0, 1.0) for name in all_null_columns]
    )


def test_qc_repeated_batches(report):
    batches = {
        at(0): ["1", "1", None],
        at(1): ["1", None, None],
        at(2): [None, "1", "1"],
        at(3): ["1", None, "1"],
    }
    bronze = [
        make_bronze_row(batch_time, key)
        for batch_time, keys in batches.items()
        for key in keys
    ]
    assert report("qc_repeated_batches", bronze=bronze) == to_multiset(
        [(at(2), 3, at(0)), (at(3), 3, at(0))]
    )


def test_qc_batch_mix_shift(report):
    bronze = [
        make_bronze_row(JANUARY, "1", department=key, job="1")
        for key in ("1", "01", "1", None)
    ]
    bronze += [
        make_bronze_row(MARCH, "1", department=key, job="2") for key in ("1", "n/a")
    ]
    assert report("qc_batch_mix_shift", bronze=bronze) == to_multiset(
        [(MARCH, "department_id", JANUARY, 2, 0.25), (MARCH, "job_id", JANUARY, 2, 1.0)]
    )


def test_qc_shared_lookup_names(report):
    jobs = [
        (1, "Clerk"),
        (2, "clerk "),
        (3, "Clerk"),
        (4, "Alone"),
        (4, "Alone"),
        (5, None),
        (6, None),
    ]
    assert report(
        "qc_shared_lookup_names", silver_jobs=jobs, silver=[make_hire_row(1, job=2)] * 2
    ) == to_multiset(
        [
            ("jobs", 1, "Clerk", "clerk", 3, 2, 0),
            ("jobs", 2, "clerk ", "clerk", 3, 2, 2),
            ("jobs", 3, "Clerk", "clerk", 3, 2, 0),
        ]
    )


def test_qc_mendable_lines(report):
    lines = [
        '1,"An',
        'a",2021,1,2',
        '2,"Ana',
        'Paz, Jr.",2021,1,2',
        "3;Paz, Ana\\;2021;;2",
        "4,Bo,2021,1,2,,",
    ]
    lines += ["5,Cy,2021,1,2,x", "n/a;Di;2021;1;2", "6,Ed,2021,1,2", '7,"never closed']
    actual = report(
        "qc_mendable_lines",
        hire_file_lines=[("f", JANUARY, *line) for line in enumerate(lines, 1)],
    )
    assert to_multiset(row[2:] for row in actual) == to_multiset(
        [
            (1, "rejoined", "1", "An\na", "2021", "1", "2"),
            (3, "rejoined", "2", "Ana\nPaz, Jr.", "2021", "1", "2"),
            (5, "semicolons", "3", "Paz, Ana\\", "2021", None, "2"),
            (6, "trailing_commas", "4", "Bo", "2021", "1", "2"),
        ]
    )


def test_lookup_snapshot_diff(report):
    jobs = [
        ("1", "Clerk", JANUARY),
        ("2", None, JANUARY),
        ("1", "Clerk", FEBRUARY),
        ("01", "clerk", FEBRUARY),
    ]
    jobs += [("1", "clerk", MARCH), ("2", None, MARCH), ("id", "header", MARCH)]
    assert report("lookup_snapshot_diff", bronze_jobs=jobs) == to_multiset(
        [
            ("jobs", JANUARY, 1, "added", None, "Clerk"),
            ("jobs", JANUARY, 2, "added", None, None),
            ("jobs", FEBRUARY, 1, "renamed", "Clerk", "clerk"),
            ("jobs", FEBRUARY, 2, "removed", None, None),
            ("jobs", MARCH, 2, "added", None, None),
        ]
    )


HIRE_VERSION_ROWS = [
    make_bronze_row(at(0), "1", "Ana"),
    make_bronze_row(at(0), "1", "Al"),
    make_bronze_row(at(1), "01", "Ana"),
    make_bronze_row(at(2), "1", None),
]
HIRE_VERSION_ROWS += [
    make_bronze_row(at(3), "1", "Ana"),
    make_bronze_row(at(1), None),
    make_bronze_row(at(3), None),
    make_bronze_row(at(3), "n/a"),
]


def test_hire_version_history(report):
    assert report("hire_version_history", bronze=HIRE_VERSION_ROWS) == to_multiset(
        [
            (1, 1, "Ana", None, None, None, at(0), at(2), False),
            (1, 2, None, None, None, None, at(2), at(3), False),
            (1, 3, "Ana", None, None, None, at(3), None, True),
        ]
    )


def test_batch_replay_metrics(report):
    assert report("batch_replay_metrics", bronze=HIRE_VERSION_ROWS) == to_multiset(
        [
            (at(0), 2, 1, 0, 0, 1),
            (at(1), 2, 1, 0, 1, 2),
            (at(2), 1, 0, 1, 0, 2),
            (at(3), 3, 1, 1, 0, 3),
        ]
    )


def test_quarter_restatement(report):
    march = datetime(2021, 3, 1)
    quarter_close = datetime(2021, 4, 1)
    bronze = [
        make_bronze_row(march, key, "a", "2021-02", "1") for key in ("1", "2", None)
    ]
    bronze += [
        make_bronze_row(quarter_close, "2", "a", "2021-04-01", "1"),
        make_bronze_row(quarter_close, "3", "a", "2021-03-31"),
        make_bronze_row(quarter_close, "3", None),
    ]
    assert report("quarter_restatement", bronze=bronze) == to_multiset(
        [(1, 1, 2, 1, 0, 1), (None, 1, 0, 1, 1, 0), (1, 2, 1, 1, 0, 0)]
    )


def test_hires_by_historic_department(report):
    noon = datetime(2021, 6, 1, 12)
    departments = [
        ("1", "Old", datetime(2021, 1, 1)),
        ("1", "New", noon),
        ("01", None, noon),
    ]
    silver = [
        make_hire_row(1, "a", hired, 1)
        for hired in ("2020", "2021-05-31", "2021-06-01", "2021-06-01", "pending")
    ]
    silver += [make_hire_row(2, "b", "2021", 9), make_hire_row(3, "c", "2021")]
    assert report(
        "hires_by_historic_department", silver=silver, bronze_departments=departments
    ) == to_multiset([(1, "Old", 2020, 1), (1, "Old", 2021, 1), (1, "New", 2021, 2)])


def test_hires_by_quarter_as_of(report):
    before_cutoff = at(-1)
    bronze = [
        make_bronze_row(before_cutoff, "1", name, hired, "1", "1")
        for name, hired in (("Al", "2021-01"), ("Bo", "2021-12"))
    ]
    bronze += [
        make_bronze_row(before_cutoff, None, "Cy", "2021-04", "1", "1"),
        make_bronze_row(JANUARY, "1", "Di", "2021-07", "1", "1"),
    ]
    departments = [("1", "Old", before_cutoff), ("1", "New", JANUARY)]
    lookups = {
        "bronze_departments": departments,
        "bronze_jobs": [("1", None, before_cutoff)],
    }
    assert report("hires_by_quarter_as_of", bronze=bronze, **lookups) == to_multiset(
        [("Old", None, 0, 1, 0, 1)]
    )


def test_mean_hires_baseline(report):
    silver = [
        make_hire_row(1, "a", "2021", department, 1)
        for department in (1, 1, 1, None, None, 9)
    ]
    silver += [
        make_hire_row(2, "b", "2020-12-31", 1, 1),
        make_hire_row(3, "c", "2021", 1),
        make_hire_row(4, "d", None, 1, 1),
    ]
    assert report("mean_hires_baseline", silver=silver) == to_multiset(
        [(2021, 3, 6, 2.0, 1), (2020, 1, 1, 1.0, 0)]
    )


def test_hires_with_subtotals(report):
    silver = [make_hire_row(1, "a", "2021-03-31", 1, 1)] * 2 + [
        make_hire_row(2, "b", "2021-04", 1, 2),
        make_hire_row(3, "c", "2021-12", 2, 1),
    ]
    assert report(
        "hires_with_subtotals",
        silver=[*silver, make_hire_row(4, "d", "2022", 1, 1)],
        **LOOKUP_ROWS,
    ) == to_multiset(
        [
            ("pair", "Sales", "Clerk", 2, 0, 0, 0, 2, 0.5),
            ("pair", "Sales", "Analyst", 0, 1, 0, 0, 1, 0.25),
            ("pair", None, "Clerk", 0, 0, 0, 1, 1, 0.25),
            ("department", "Sales", None, 2, 1, 0, 0, 3, 0.75),
            ("department", None, None, 0, 0, 0, 1, 1, 0.25),
            ("job", None, "Clerk", 2, 0, 0, 1, 3, 0.75),
            ("job", None, "Analyst", 0, 1, 0, 0, 1, 0.25),
            ("total", None, None, 2, 1, 0, 1, 4, 1.0),
        ]
    )


def test_top_jobs_per_department(report):
    silver = [
        make_hire_row(1, "a", "2021", 1, job)
        for job in (1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 9)
    ]
    lookups = {
        **LOOKUP_ROWS,
        "silver_jobs": [(1, "A"), (2, "B"), (3, "C"), (4, None), (5, "E")],
    }
    assert report("top_jobs_per_department", silver=silver, **lookups) == to_multiset(
        [
            ("Sales", "A", 3, 1, 0.3),
            ("Sales", "B", 2, 2, 0.2),
            ("Sales", "C", 2, 2, 0.2),
            ("Sales", None, 2, 2, 0.2),
        ]
    )


def test_department_hiring_trend(report):
    silver = [
        make_hire_row(1, "a", hired, None, 1)
        for hired in ("2020-01-31", "2020-01", "2021-01", "2021-02-01", "2020-03")
    ]
    silver += [make_hire_row(2, "b", "2021", 5), make_hire_row(3, "c", "2019", 6, 1)]
    assert report("department_hiring_trend", silver=silver) == to_multiset(
        [(None, 1, 1, 2, 1, -0.5), (None, 2, 1, 0, 2, None), (None, 3, 0, 1, 2, -1.0)]
        + [(None, month, 0, 0, 2, None) for month in range(4, 13)]
    )


def test_mart_exclusion_funnel(report):
    silver = [
        make_hire_row(1),
        make_hire_row(2, "b", "2022-01-01"),
        make_hire_row(3, "c", "2021"),
        make_hire_row(4, "d", "2021", None, 9),
    ]
    silver += [make_hire_row(5, "e", "2021", 9, 1)] + [
        make_hire_row(6, "f", "2021-12-31", 2, 1)
    ] * 2
    lookups = {
        **LOOKUP_ROWS,
        "silver_jobs": [(1, "Clerk"), (1, "Teller"), (1, "Teller")],
    }
    assert report("mart_exclusion_funnel", silver=silver, **lookups) == to_multiset(
        [
            ("no_date", 1, 0),
            ("other_year", 1, 0),
            ("null_job", 1, 0),
            ("unknown_job", 1, 0),
        ]
        + [("null_department", 0, 0), ("unknown_department", 1, 0), ("counted", 2, 6)]
    )


def test_duplicate_hire_clusters(report):
    linked_rows = [
        ("5", "Ana Paz", "2021"),
        ("3", " ANA  PAZ", "2021"),
        ("03", "Ana P", "2021"),
        ("9", "ana p", "2021"),
    ]
    unmatched_rows = [
        ("6", "Ana Paz", "2021-01"),
        (None, "Ana Paz", "2021"),
        ("7", " ", "2021"),
        ("8", "", "2021"),
    ]
    assert report(
        "duplicate_hire_clusters",
        bronze=[make_bronze_row(JANUARY, *row) for row in linked_rows + unmatched_rows],
    ) == to_multiset([(3, 3, 3), (5, 3, 3), (9, 3, 3)])
