"""Hires per department, job and quarter, and the reports built on those counts.

Hires are pre-aggregated by id before joining the lookup tables. This takes one scan of three columns, removes
the skew from large departments, and reduces the join input to a few rows per id pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from hireforge.functions.casts import hire_date, hired_in

REPORT_YEAR = 2021
QUARTERS = ("Q1", "Q2", "Q3", "Q4")
NAME_COLUMNS = ("department", "jobs")


def hires_by_quarter(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
    weight: Column | None = None,
) -> DataFrame:
    """Count the hires in `year` by department name and job name, with one column per quarter.

    Hires with a null or unknown lookup id are dropped, ids that share a name are counted together, and
    duplicate lookup rows multiply the counts. `weight` is each hire's contribution; -1 retracts a hire.
    """
    return _count_by_names(hires.filter(hired_in(year)), departments, jobs, [], weight)


def hires_by_year_and_quarter(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Compute the `hires_by_quarter` counts for `years` (default: all), with a leading `hire_year` column."""
    if years is not None:
        hires = hires.filter(reduce(or_, map(hired_in, years), lit(False)))
    hires_with_year = hires.withColumn("hire_year", F.year(hire_date())).filter(
        col("hire_year").isNotNull()
    )
    return _count_by_names(hires_with_year, departments, jobs, ["hire_year"], None)


def with_subtotals(mart: DataFrame) -> DataFrame:
    """Add department and job subtotals, a grand total, and each row's share of all hires to a quarter mart."""
    # Indexed by grouping_id, where a set bit marks a rolled-up column.
    levels = array(*map(lit, ("pair", "department", "job", "total")))
    cube = mart.cube(*NAME_COLUMNS).agg(
        levels[grouping_id().cast("int")].alias("level"), *_quarter_sums()
    )
    total_hires = mart.agg(F.sum(_year_total())).scalar()
    share = try_divide(_year_total(), total_hires).alias("share")
    return cube.filter(_year_total() > 0).select(
        "level", *NAME_COLUMNS, *QUARTERS, _year_total().alias("hires"), share
    )


def top_jobs(mart: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` jobs by hires for each department in a quarter mart. Tied jobs share a rank."""
    # Each window partition has one row per job name, regardless of the department's hire count.
    department_window = Window.partitionBy("department")
    ranked = mart.select(*NAME_COLUMNS, _year_total().alias("hires")).withColumns(
        {
            "job_rank": rank().over(department_window.orderBy(desc("hires"))),
            "share": col("hires") / F.sum("hires").over(department_window),
        }
    )
    return ranked.filter(col("job_rank") <= top_n)


def apply_count_delta(mart: DataFrame, delta: DataFrame) -> DataFrame:
    """Add the signed counts in `delta` to a quarter mart, dropping department/job pairs with no hires left."""
    return (
        mart.unionByName(delta)
        .groupBy(*NAME_COLUMNS)
        .agg(*_quarter_sums())
        .filter(_year_total() > 0)
    )


def compute_mart_changes(mart: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the quarter mart rows that change when the signed counts in `delta` are added.

    Each row has its new counts and an `action`: 'insert', 'update', or 'delete' if no hires remain.
    """
    nonzero_delta = delta.filter(
        reduce(or_, (col(quarter) != 0 for quarter in QUARTERS))
    )
    existing = mart.select(_name_join_key(), struct(*QUARTERS).alias("_old"))
    old_counts = col("_old")
    updated = nonzero_delta.select("*", _name_join_key()).join(
        existing, "_pair", "left"
    )
    updated = updated.withColumns(
        {name: col(name) + coalesce(old_counts[name], lit(0)) for name in QUARTERS}
    )
    action = (
        when(old_counts.isNull(), "insert")
        .when(_year_total() == 0, "delete")
        .otherwise("update")
    )
    return updated.select(*NAME_COLUMNS, *QUARTERS, action.alias("action"))


def apply_mart_changes(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `compute_mart_changes` to a quarter mart, leaving all other rows unchanged."""
    unchanged = (
        mart.select("*", _name_join_key())
        .join(changes.select(_name_join_key()), "_pair", "left_anti")
        .drop("_pair")
    )
    return unchanged.unionByName(
        changes.filter(col("action") != "delete").drop("action")
    )


def lookup_weights(lookup: DataFrame, id_column: str, *name_columns: str) -> DataFrame:
    """Deduplicate a lookup table, renaming `id` to `id_column` and adding each entry's count as `<id_column>_rows`.

    Multiplying by that count reproduces the join fan-out without generating the duplicate rows.
    """
    return lookup.groupBy(col("id").alias(id_column), *name_columns).agg(
        count("*").alias(f"{id_column}_rows")
    )


def _count_by_names(
    hires: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    leading_keys: Sequence[str],
    weight: Column | None,
) -> DataFrame:
    weight = lit(1) if weight is None else weight
    quarter_weights = (
        when(col("quarter") == quarter, weight).otherwise(0) for quarter in (1, 2, 3, 4)
    )
    counts_by_id = (
        hires.withColumn("quarter", F.quarter(hire_date()))
        .groupBy(*leading_keys, "department_id", "job_id")
        .agg(
            *(
                F.sum(expr).alias(name)
                for expr, name in zip(quarter_weights, QUARTERS, strict=True)
            )
        )
    )
    fanout = col("department_id_rows") * col("job_id_rows")
    return (
        counts_by_id.join(
            lookup_weights(departments, "department_id", "department"), "department_id"
        )
        .join(lookup_weights(jobs, "job_id", "jobs"), "job_id")
        .groupBy(*leading_keys, *NAME_COLUMNS)
        .agg(*(F.sum(col(name) * fanout).alias(name) for name in QUARTERS))
    )


def _quarter_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in QUARTERS]


def _year_total() -> Column:
    return reduce(add, map(col, QUARTERS))


def _name_join_key() -> Column:
    """Build a null-safe composite join key from the department and job names."""
    return struct(*NAME_COLUMNS).alias("_pair")
