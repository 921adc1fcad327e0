"""Audit logging: one run log row for every stage run, whether it succeeds or fails."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from hireforge.functions.times import warehouse_now
from hireforge.sources.literals import create_literal_df
from hireforge.sources.tables import Table
from hireforge.warehouse import RUN_LOG

# Values for the log's `status` column, and for `error_msg` after a successful run.
SUCCESS = "Success"
ERROR = "ERROR"
SUCCESS_MESSAGE = "All run OK"


class Step(Enum):
    """Steps within a stage. Each value is the `error_msg` prefix logged when that step fails."""

    FIND_SCHEMA = "Error in schema"
    READ_SOURCE = "Error reading Source"
    FIND_KEYS = "Error using the mappings"
    READ_BRONZE = "Error reading bronze"
    READ_SILVER = "Error reading columns and schema from silver"
    TRANSFORM = "Error applying Transformations"
    MERGE = "Error in Merge"
    QUARTER_MART = "Error in Query 1"
    ABOVE_MEAN_MART = "Error in Query 2"
    CHECKS = "Error in Quality Checks"
    UPKEEP = "Error in Upkeep"


@dataclass
class StageRun:
    """Progress of a running stage: its current step and the number of rows read and written.

    Row counts are collected during the write. If the stage fails earlier, `source` is counted for the log.
    """

    step: Step
    source_count: int = 0
    target_count: int = 0
    source: DataFrame | None = None


@contextmanager
def audited(
    spark: SparkSession, task_name: str, log_table: str, first_step: Step
) -> Iterator[StageRun]:
    """Log the enclosed block as one run. Exceptions are logged and then re-raised unchanged."""
    run = StageRun(first_step)
    started_at = warehouse_now()

    def write_log_entry(status: str, message: str) -> None:
        entry = (
            task_name,
            status,
            message,
            started_at,
            warehouse_now(),
            run.source_count,
            run.target_count,
        )
        Table(spark, log_table).append(
            create_literal_df(spark, [entry], RUN_LOG.schema)
        )

    try:
        yield run
    except Exception as error:
        if run.source is not None and not run.source_count:
            # If the source is unreadable, a failed count must not mask the original error.
            with suppress(Exception):
                run.source_count = run.source.count()
        write_log_entry(ERROR, f"{run.step.value}: {error}")
        raise
    write_log_entry(SUCCESS, SUCCESS_MESSAGE)
