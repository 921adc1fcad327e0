"""Conform raw rows to a target schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.functions.casts import cast_to_type


def conform_to_schema(
    df: DataFrame, target_schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of `target_schema` by name, in schema order, followed by those in `keep`.

    Values that cannot be cast become null, so they neither drop rows nor fail the job. Raises ValueError
    if `df` is missing a target column.
    """
    source_columns = {name.lower() for name in df.columns}
    missing = [
        name for name in target_schema.names if name.lower() not in source_columns
    ]
    if missing:
        raise ValueError(
            f"The target has columns that the source lacks: {', '.join(missing)}"
        )
    return df.select(
        *map(typed_value, target_schema),
        *(name for name in keep if name not in target_schema.names),
    )


def cast_bronze_batches(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Cast bronze rows to the feed's silver schema, keeping the batch column."""
    return conform_to_schema(bronze, feed.silver_schema, keep=[BATCH_COLUMN])


def lost_by_cast(field: StructField) -> Column:
    """Return a condition that is true where the field's raw value is non-null but casts to null."""
    return col(field.name).isNotNull() & typed_value(field).isNull()


def typed_value(field: StructField) -> Column:
    """Cast the field's raw column to its declared type, returning null where the cast fails."""
    return cast_to_type(field.name, field.dataType).alias(field.name)
