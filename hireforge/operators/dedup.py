"""Deterministic deduplication by key, independent of input row order.

Deduplication uses an aggregation instead of a window function. Each task partially aggregates its rows
before the shuffle, so even a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from hireforge.feeds import BATCH_COLUMN


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the highest-ranking row for each key. Null keys are treated as equal.

    Rows are compared by `order` and then by the remaining columns, with nulls lowest and strings by code point.
    If set, `count_as` names an extra column holding the number of input rows for each key.
    """
    sort_columns = [
        *order,
        *(name for name in df.columns if name not in keys and name not in order),
    ]
    count_columns = [count_as] if count_as else []
    grouped_df = df.groupBy(*keys).agg(
        F.max(struct(*sort_columns)).alias("_row"),
        *(count("*").alias(name) for name in count_columns),
    )
    max_row = col("_row")
    return grouped_df.select(
        *(name if name in keys else max_row[name].alias(name) for name in df.columns),
        *count_columns,
    )


def get_latest_records(bronze_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, taken from the latest batch that contains the key."""
    return deduplicate_by_key(bronze_df, keys, order=[BATCH_COLUMN])


def deduplicate_within_batches(
    typed_df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep one row per key within each batch."""
    return deduplicate_by_key(typed_df, [*keys, BATCH_COLUMN], count_as=count_as)


def replay_batches(
    typed_df: DataFrame, keys: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the rows that would result from merging the batches sequentially, oldest first.

    This is the latest deduplicated row for each key. Null keys never match in a merge, so they are only
    deduplicated within their batch. Requires a single shuffle regardless of the number of batches.
    """
    tagged_df = typed_df.withColumn("_keyless_batch", null_key_batch(keys))
    return deduplicate_by_key(
        tagged_df, [*keys, "_keyless_batch"], [BATCH_COLUMN], count_as
    ).drop("_keyless_batch")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys. Only the key columns are read and shuffled."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .drop("_rows")
    )


def null_key_batch(keys: Sequence[str]) -> Column:
    """Return the row's batch time if any key column is null, otherwise null."""
    return when(has_null_key(keys), col(BATCH_COLUMN))


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate for rows with a null in any key column. Such rows never match in a merge."""
    return reduce(or_, map(isnull, keys))
