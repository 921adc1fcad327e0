"""Exact row occurrence counts for high-cardinality data that may not fit in a single task's memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, xxhash64

from hireforge.operators.sizes import TableSize
from hireforge.operators.skew import find_hot_keys, get_shuffle_partitions

COUNT_BYTES_PER_TASK_CONF = "spark.hireforge.countedBytesPerTask"
"""Session config key for the approximate uncompressed bytes of distinct rows that one task may aggregate."""

_DEFAULT_COUNT_BYTES_PER_TASK = 16 * 1024 * 1024


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its `count`.

    A plain aggregation holds all distinct rows of an input split before the shuffle, and a fixed fraction of all
    distinct rows after it. High-cardinality input is therefore first repartitioned according to its size, and only
    hot keys get map-side aggregation. The size is an estimate and only affects the plan. `df` is scanned more than
    once.
    """
    keys = df.columns
    distinct_count = approx_count_distinct(xxhash64(*keys)).alias("different")
    stats = df.agg(
        distinct_count, count("*").alias("rows"), *TableSize.aggregates(df, keys)
    ).first()
    bytes_per_task = int(
        df.sparkSession.conf.get(
            COUNT_BYTES_PER_TASK_CONF, str(_DEFAULT_COUNT_BYTES_PER_TASK)
        )
    )
    num_partitions = math.ceil(
        stats.row_bytes * stats.different / max(stats.rows, 1) / bytes_per_task
    )
    if num_partitions <= 1:
        return df.groupBy(keys).count()

    hot_keys = find_hot_keys(df, keys)
    non_skewed = df if hot_keys is None else df.filter(~hot_keys.condition)
    counts = (
        non_skewed.repartition(max(num_partitions, get_shuffle_partitions(df)), *keys)
        .groupBy(keys)
        .count()
    )
    return (
        counts
        if hot_keys is None
        else counts.unionByName(df.filter(hot_keys.condition).groupBy(keys).count())
    )
