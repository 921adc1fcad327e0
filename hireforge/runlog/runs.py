"""Shared column expressions for the run log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from hireforge.functions.times import seconds_between
from hireforge.plans.audit import ERROR

TASK = "task_name"


def is_failed() -> Column:
    """Return whether a run failed. Only an exact match on the error status counts."""
    return col("status") == ERROR


def duration_seconds() -> Column:
    """Return the run duration in seconds. Clock skew can make it negative."""
    return seconds_between("start_date", "end_date")
