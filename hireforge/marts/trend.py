"""Year-over-year hiring trends per department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from hireforge.functions.casts import hire_date, hired_in
from hireforge.marts.quarters import REPORT_YEAR


def build_two_year_series(hires: DataFrame, year: int, periods: int) -> DataFrame:
    """Count hires with a non-null job id, per department id and period of the year (4 quarters or 12 months).

    Returns the array columns `prior` (for `year - 1`) and `current` (for `year`). Periods with no hires
    are filled with 0.
    """
    date = col("hire_date")
    period_index = (F.year(date) - (year - 1)) * periods + (
        (F.month(date) - 1) * periods / 12
    ).cast("int")
    counts = (
        hires.filter(col("job_id").isNotNull() & (hired_in(year - 1) | hired_in(year)))
        .withColumn("hire_date", hire_date())
        .groupBy("department_id", period_index.alias("position"))
        .count()
    )
    # The map is bounded: at most one entry per period across the two years.
    counts_by_period = map_from_entries(
        collect_list(struct("position", "count"))
    ).alias("counts")
    series = transform(
        sequence(lit(0), lit(2 * periods - 1)),
        lambda i: coalesce(try_element_at("counts", i), lit(0)),
    )
    return (
        counts.groupBy("department_id")
        .agg(counts_by_period)
        .select(
            "department_id",
            F.slice(series, 1, periods).alias("prior"),
            F.slice(series, periods + 1, periods).alias("current"),
        )
    )


def monthly_trend(hires: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return twelve rows per department id with monthly hires, year-to-date hires and year-over-year growth."""
    months = build_two_year_series(hires, year, 12).withColumn(
        "month", explode(sequence(lit(1), lit(12)))
    )
    month = col("month")
    current_hires = element_at("current", month)
    prior_hires = element_at("prior", month)
    year_to_date = aggregate(
        F.slice("current", 1, month), lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return months.select(
        "department_id",
        "month",
        current_hires.alias("hires"),
        prior_hires.alias("prior_hires"),
        year_to_date.alias("year_to_date"),
        try_divide(current_hires - prior_hires, prior_hires).alias("growth"),
    )
