"""Tests that approximate results stay within their error bounds and that models generalize to holdout data."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from hireforge.feeds import HIRES
from hireforge.models.forecast import forecast_quarters
from hireforge.models.queries import impute_missing_department
from hireforge.quality import estimates, queries
from hireforge.sources.tables import Table
from hireforge.statements import load_statement
from tests.support.frames import (
    FEBRUARY,
    JANUARY,
    MARCH,
    to_multiset,
    run_duckdb_query,
    create_df,
)
from tests.support.jobs import list_data_files


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request):
    """Return a dataset directory. Only the large dataset exceeds sketch capacity and exercises approximation."""
    return request.getfixturevalue(f"{request.param}_folder")


def query_exact_rows(data_dir, query_name):
    return run_duckdb_query(data_dir, load_statement("quality", query_name))[1]


def index_by_first_column(rows):
    return {row[0]: tuple(row[1:]) for row in rows}


def close(approx_counts, exact_counts, rel_tol):
    return all(
        abs(approx - exact) <= (max(2, rel_tol * exact) if exact else 0)
        for approx, exact in zip(approx_counts, exact_counts)
    )


def test_key_counts_are_within_three_percent(spark, tables):
    approx = index_by_first_column(queries.approx_count_parity(spark, tables).collect())
    exact = index_by_first_column(query_exact_rows(tables, "exact_key_counts"))
    assert approx.keys() == exact.keys()
    for feed, counts in approx.items():
        assert counts[:2] == exact[feed][:2]
        assert close(counts[2:], exact[feed][2:], 0.03)


def test_key_growth_is_within_five_percent(spark, tables):
    approx = index_by_first_column(queries.approx_key_growth(spark, tables).collect())
    exact = index_by_first_column(query_exact_rows(tables, "exact_key_growth"))
    assert approx.keys() == exact.keys()
    for batch_time, counts in approx.items():
        assert counts[0] == exact[batch_time][0]
        assert close(counts[1:], exact[batch_time][1:], 0.05)


def test_new_batch_appends_sketch_incrementally(spark, warehouse, hires):
    sketch_table = warehouse.create(spark, estimates.BATCH_SKETCHES)
    hires.add_batch(JANUARY, ("1",), ("01",), ("2",), (None,))
    assert estimates.update_batch_sketches(spark, hires.bronze, sketch_table) == 1
    files_before = list_data_files(spark, sketch_table)
    hires.add_batch(FEBRUARY, ("2",), ("3",))
    assert estimates.update_batch_sketches(spark, hires.bronze, sketch_table) == 1
    assert files_before < list_data_files(spark, sketch_table)
    assert to_multiset(estimates.key_growth(spark.table(sketch_table))) == to_multiset(
        [(JANUARY, 4, 2, 2), (FEBRUARY, 2, 2, 3)]
    )


def test_sketches_reflect_dropped_extended_and_redelivered_batches(
    spark, warehouse, hires
):
    sketch_table = warehouse.create(spark, estimates.BATCH_SKETCHES)
    for batch_time in (JANUARY, FEBRUARY, MARCH):
        hires.add_batch(batch_time, ("1",))
    estimates.update_batch_sketches(spark, hires.bronze, sketch_table)
    Table(spark, hires.bronze).drop_partitions([JANUARY, MARCH])
    hires.add_batch(FEBRUARY, ("2",))
    hires.add_batch(MARCH, ("3",))
    assert [
        estimates.update_batch_sketches(spark, hires.bronze, sketch_table)
        for _ in range(2)
    ] == [2, 0]
    assert to_multiset(estimates.key_growth(spark.table(sketch_table))) == to_multiset(
        [(FEBRUARY, 2, 2, 2), (MARCH, 1, 1, 3)]
    )


def test_lag_quantiles_are_within_rank_error_bound(spark, tables):
    approx = index_by_first_column(queries.approx_arrival_lag(spark, tables).collect())
    exact = dict(query_exact_rows(tables, "sorted_arrival_lags"))
    assert approx.keys() == exact.keys()
    for department, lags in exact.items():
        count = len(lags)
        rank_error = 0.005 * len(lags) + 1
        assert approx[department][:3] == (count, lags[0], lags[-1])
        for quantile, lag in zip((0.5, 0.9, 0.99), approx[department][3:], strict=True):
            min_rank = max(1, math.ceil(quantile * count - rank_error))
            max_rank = math.floor(quantile * count + rank_error)
            assert lag in lags[min_rank - 1 : max_rank]


def test_reports_all_frequent_values_and_excludes_rare_values(spark, tables):
    approx = queries.approx_frequent_values(spark, tables).collect()
    exact = {
        (column, value): count
        for column, value, count in query_exact_rows(tables, "exact_value_counts")
    }
    total_rows = sum(exact.values()) // len(HIRES.columns)
    reported_values = {(row.column_name, row.value) for row in approx}
    assert len(reported_values) == len(approx)
    assert {
        key for key, count in exact.items() if count >= 0.002 * total_rows
    } <= reported_values
    for row in approx:
        assert row.total_rows == total_rows
        assert exact[row.column_name, row.value] >= 0.001 * total_rows
        assert (
            abs(row.estimated_rows - exact[row.column_name, row.value])
            <= 0.001 * total_rows
        )


def test_department_imputation_beats_majority_class_baseline_on_holdout(
    spark, large_folder
):
    holdout = (
        impute_missing_department(spark, large_folder)
        .filter("role = 'holdout'")
        .collect()
    )
    accuracy = np.mean(
        [row.predicted_department_id == row.department_id for row in holdout]
    )
    baseline_accuracy = max(
        Counter(row.department_id for row in holdout).values()
    ) / len(holdout)
    assert accuracy > 2 * baseline_accuracy
    assert np.mean([row.confidence for row in holdout]) == pytest.approx(
        accuracy, abs=0.02
    )


@pytest.mark.parametrize(
    "counts",
    [[3, 0, 5, 2, 6, 1, 9, 4], [9, 8, 7, 9, 0, 0, 1, 0]],
    ids=["growing", "fading"],
)
def test_forecast_matches_least_squares_fit(spark, counts):
    months = [f"{year}-{month}" for year in (2020, 2021) for month in (3, 4, 9, 12)]
    rows = [
        (None, None, month, 1, 1)
        for month, count in zip(months, counts, strict=True)
        for _ in range(count)
    ]
    design_matrix = np.column_stack([np.tile(np.eye(4), (3, 1)), np.arange(1, 13)])
    coefficients = np.linalg.lstsq(design_matrix[:8], counts)[0]
    forecast_rows = sorted(
        forecast_quarters(create_df(spark, rows, HIRES.silver_schema)).collect()
    )
    assert [row.slope for row in forecast_rows] == pytest.approx([coefficients[-1]] * 4)
    assert [row.forecast for row in forecast_rows] == pytest.approx(
        np.maximum(design_matrix[8:] @ coefficients, 0)
    )
