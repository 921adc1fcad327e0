"""Timestamp helpers. Warehouse timestamps are UTC stored without a time zone, so session settings never shift them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)


def warehouse_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_warehouse_time(datetime.now(timezone.utc))


def to_warehouse_time(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Unlike `lit`, this does not interpret a naive datetime as system local time."""
    return expr(f"TIMESTAMP_NTZ '{to_warehouse_time(timestamp).isoformat()}'")


def clock_reading(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_literal(_EPOCH)
    )


def to_instant(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP."""
    return timestamp_seconds(
        (timestamp_ntz - timestamp_literal(_EPOCH)).cast("decimal(20,6)")
    )


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return (col(end) - col(start)).cast("decimal(20,6)").cast("double")
