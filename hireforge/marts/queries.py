"""Entry points for running the hiring reports on a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireforge.feeds import DEPARTMENTS, HIRES, JOBS
from hireforge.folder import TableFolder
from hireforge.marts import above_mean, details, quarters, trend


def mean_hires_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's mean hires per department, the threshold used by the above-mean mart."""
    return above_mean.mean_hires_by_year(TableFolder(spark, folder).silver(HIRES))


def above_mean_same_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departments whose hires in the report year exceed that year's mean."""
    tables = TableFolder(spark, folder)
    return above_mean.departments_above_mean_in_year(
        tables.silver(HIRES), tables.silver(DEPARTMENTS)
    )


def hires_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarter mart with department and job subtotals and a grand total."""
    return quarters.with_subtotals(quarters.hires_by_quarter(*_star(spark, folder)))


def top_jobs_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's top three jobs by hires in the report year."""
    return quarters.top_jobs(quarters.hires_by_quarter(*_star(spark, folder)))


def department_hiring_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's monthly hires with a year-over-year comparison."""
    return trend.monthly_trend(TableFolder(spark, folder).silver(HIRES))


def mart_exclusion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the silver hires excluded from the quarter mart, by reason."""
    return details.exclusion_funnel(*_star(spark, folder))


def _star(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    tables = TableFolder(spark, folder)
    return tables.silver(HIRES), tables.silver(DEPARTMENTS), tables.silver(JOBS)
