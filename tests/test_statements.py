"""Tests that every deterministic job matches its SQL statement on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from hireforge.plans.queries import quality_check_run
from hireforge.reports import REPORTS
from hireforge.statements import load_statement
from tests.support.frames import STRESS_SETTINGS, assert_matches_sql, settings

# These return approximate results or the current timestamp, and are tested separately.
NONDETERMINISTIC_STATEMENTS = {
    "approx_count_parity",
    "approx_frequent_values",
    "approx_key_growth",
    "quality_check_run",
}


@pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Yield a comparison future per selected report on one dataset. Each uses few cores, so they run concurrently."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    test_params = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    report_names = [
        params["name"]
        for params in test_params
        if params[request.fixturename] == request.param
    ]

    def assert_report_matches_sql(name):
        package = REPORTS[name].__module__.split(".")[1]
        assert_matches_sql(
            REPORTS[name](spark, folder), folder, load_statement(package, name)
        )

    with settings(
        spark, STRESS_SETTINGS if request.param == "awkward" else {}
    ), ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(assert_report_matches_sql, name) for name in report_names
        }
        pool.shutdown(cancel_futures=True)


def test_delivery_lag_states_match_batch_states(spark, large_folder):
    batches = sorted(REPORTS["skipped_batches"](spark, large_folder).collect())
    lags = sorted(
        REPORTS["run_delivery_lag"](spark, large_folder).filter("site = ''").collect()
    )
    assert [(row.feed, row.state) for row in lags] == [
        (row.feed, row.state) for row in batches
    ]
    assert {row.state for row in lags} == {"merged", "skipped", "pending"}


def test_quality_check_results_match_sql(spark, folder):
    results_df = quality_check_run(spark, folder)
    assert_matches_sql(
        results_df.drop("time_of_test"),
        folder,
        load_statement("plans", "quality_verdicts"),
    )
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row.time_of_test)
        for row in results_df.collect()
    )
