"""Forecast next year's hires per department and quarter from two years of trend and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
)

from hireforge.marts.quarters import REPORT_YEAR
from hireforge.marts.trend import build_two_year_series


def forecast_quarters(hires: DataFrame, last_year: int = REPORT_YEAR) -> DataFrame:
    """Forecast hires for the four quarters after `last_year`, clamping negative values to zero.

    The model has one seasonal level per quarter and a shared slope, fitted by least squares to the eight
    quarterly counts of `last_year` and the prior year. The fit has a closed form: each quarter is observed twice,
    four periods apart, so the slope is the mean year-over-year difference divided by four. The forecast
    extrapolates six periods from the midpoint of a quarter's two observations.
    """
    series = build_two_year_series(
        hires.filter(isnotnull("department_id")), last_year, 4
    )
    prior, current = (
        sum(col(year_column)[i] for i in range(4))
        for year_column in ("prior", "current")
    )
    fitted = series.withColumns(
        {"training_hires": prior + current, "slope": (current - prior) / 16}
    )
    quarter = col("quarter")
    level = (element_at("prior", quarter) + element_at("current", quarter)) / 2
    return fitted.withColumn("quarter", explode(sequence(lit(1), lit(4)))).select(
        "department_id",
        "quarter",
        "training_hires",
        "slope",
        greatest(level + 6 * col("slope"), lit(0.0)).alias("forecast"),
    )
