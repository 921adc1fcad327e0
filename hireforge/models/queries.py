"""Entry points for fitting the models on a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireforge.feeds import HIRES
from hireforge.folder import TableFolder
from hireforge.models import departments, durations, forecast
from hireforge.warehouse import RUN_LOG


def impute_missing_department(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a department for hires that have none, and for a holdout set used to evaluate the predictions."""
    return departments.predict_departments(TableFolder(spark, folder).silver(HIRES))


def hiring_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each department's hires for the four quarters after the report year."""
    return forecast.forecast_quarters(TableFolder(spark, folder).silver(HIRES))


def run_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each task's run duration against its input row count, and count the slow outliers."""
    return durations.fit_durations(TableFolder(spark, folder).read(RUN_LOG))
