"""Drill-down reports for the marts: hire-level details and exclusion reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    quarter,
    struct,
    when,
)

from hireforge.functions.casts import hire_date
from hireforge.marts.quarters import REPORT_YEAR, lookup_weights
from hireforge.operators.joins import lookup_join


def hire_details(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Return one row per hire with its date, department and job. Duplicate lookup ids resolve to the max name."""
    for lookup, id_column, name_column in (
        (departments, "department_id", "department"),
        (jobs, "job_id", "jobs"),
    ):
        names = lookup.groupBy(col("id").alias(id_column)).agg(
            F.max(name_column).alias(name_column)
        )
        hires = lookup_join(hires, names, [id_column])
    return hires.withColumn("hire_date", hire_date()).select(
        "id",
        "name",
        "hire_date",
        F.year("hire_date").alias("hire_year"),
        quarter("hire_date").alias("quarter"),
        "department_id",
        "department",
        "job_id",
        "jobs",
    )


def exclusion_funnel(
    hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Count hires by the first reason that excludes them from the quarter mart, or 'counted' if none applies.

    `silver_rows` sums to the row count of `hires`. `mart_hires` sums to the mart's grand total, and
    exceeds the counted rows when lookup ids are duplicated.
    """
    groups = (
        hires.groupBy(
            (F.year(hire_date()) == year).alias("in_year"), "department_id", "job_id"
        )
        .count()
        .join(lookup_weights(jobs, "job_id"), "job_id", "left")
        .join(lookup_weights(departments, "department_id"), "department_id", "left")
    )
    outcomes = {
        "no_date": isnull("in_year"),
        "other_year": ~col("in_year"),
        "null_job": isnull("job_id"),
        "unknown_job": isnull("job_id_rows"),
        "null_department": isnull("department_id"),
        "unknown_department": isnull("department_id_rows"),
        "counted": lit(True),
    }
    fanout = col("job_id_rows") * col("department_id_rows")
    classified = groups.select(
        coalesce(
            *(when(condition, name) for name, condition in outcomes.items())
        ).alias("outcome"),
        col("count").alias("silver_rows"),
        when(col("in_year"), col("count") * fanout).alias("mart_hires"),
    )

    def sum_measure(outcome: str, measure: str) -> Column:
        return coalesce(
            F.sum(when(col("outcome") == outcome, col(measure))), lit(0)
        ).alias(measure)

    # Use a single global aggregation so that outcomes with no hires still get a row.
    outcome_structs = [
        struct(
            lit(name).alias("outcome"),
            sum_measure(name, "silver_rows"),
            sum_measure(name, "mart_hires"),
        )
        for name in outcomes
    ]
    return classified.agg(array(*outcome_structs).alias("rows")).select(inline("rows"))
