"""Tests that each data quality check passes on valid tables and fails on the defect it targets."""

from __future__ import annotations

import pytest

from hireforge.plans.checks import CheckFailedError
from hireforge.plans.full_run import run_logged_checks
from hireforge.quality.verdict_history import parse_check_results
from hireforge.warehouse import CHECK_RESULTS
from tests.support.frames import JANUARY, to_multiset, read_table_rows


@pytest.mark.parametrize(
    ("silver_rows", "outcomes"),
    [
        pytest.param([(1, "Ana"), (2, "Bo")], [True, True, True], id="sound"),
        pytest.param([(1, "Ana"), (1, "Bo")], [False, True, True], id="repeated key"),
        pytest.param([(1, "Ana")], [True, False, True], id="missing row"),
        pytest.param([(1, "Ana"), (2, None)], [True, True, False], id="lost value"),
    ],
)
def test_defect_fails_only_the_corresponding_check(
    spark, warehouse, hires, silver_rows, outcomes
):
    hires.add_batch(
        JANUARY,
        ("1", "Ana", "2021", "1", "1"),
        ("1", None),
        ("2", "Bo", "2021", "1", "1"),
    )
    hires.add_silver(*((*row, "2021", 1, 1) for row in silver_rows))
    check_results = run_logged_checks(spark, warehouse)
    assert [result.passed for result in check_results] == outcomes
    assert read_table_rows(
        spark, warehouse.name(CHECK_RESULTS), "name_of_test", "conclusion"
    ) == to_multiset(
        (result.name_of_test, str(result.passed)) for result in check_results
    )


def test_strict_mode_persists_parseable_results_before_raising(spark, warehouse, hires):
    hires.add_batch(JANUARY, ("1", None))
    with pytest.raises(CheckFailedError, match="Counts of records"):
        run_logged_checks(spark, warehouse, raise_on_fail=True)
    metrics = dict(
        parse_check_results(spark.table(warehouse.name(CHECK_RESULTS)))
        .select("metric", "value")
        .collect()
    )
    assert len(metrics) == 3 + 6 + 18
    assert (
        metrics["brz_hir_count"],
        metrics["sil_hir_count"],
        metrics["hire_name.bronze"],
    ) == (1, 0, 1)
    assert read_table_rows(spark, hires.log, "task_name", "status") == to_multiset(
        [("quality_checks", "ERROR")]
    )
