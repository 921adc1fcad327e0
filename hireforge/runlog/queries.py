"""Entry points for run log reports on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireforge.folder import TableFolder
from hireforge.runlog import freshness, health, sequences
from hireforge.warehouse import RUN_LOG


def run_health_by_task(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize runs, failures, duration and rows processed per task and month."""
    return health.compute_monthly_health(TableFolder(spark, folder).read(RUN_LOG))


def run_errors_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failures by step and error message pattern."""
    return health.summarize_errors_by_step(TableFolder(spark, folder).read(RUN_LOG))


def run_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each task's outages and time to recovery."""
    return sequences.find_failure_streaks(TableFolder(spark, folder).read(RUN_LOG))


def run_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find concurrent runs of the same task, which may have appended or merged data twice."""
    return sequences.find_overlapping_runs(TableFolder(spark, folder).read(RUN_LOG))


def run_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs whose input volume suggests an empty, truncated or duplicated delivery."""
    return sequences.find_volume_anomalies(TableFolder(spark, folder).read(RUN_LOG))


def run_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report each ingested delivery's state (merged, skipped or pending) and its latency to gold."""
    return freshness.compute_delivery_lags(TableFolder(spark, folder).read(RUN_LOG))
