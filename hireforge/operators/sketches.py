"""Bounded-size sketches, merged in two stages so that no reducer receives one from every input task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

_MERGE_BUCKETS = 256

# The frequent-items sketch has a maximum count error of 3.5 / capacity of the rows processed.
_ERROR_TIMES_CAPACITY = 3.5


def sketch_merge_bucket() -> Column:
    """Return a grouping column that distributes the input tasks' partial sketches across reducers."""
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS)).alias("_lane")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's values, including null, that occur in at least `min_share` of the rows, in one pass.

    All columns must have the same type. Returns column_name, value, estimated_rows and total_rows. The
    estimation error is below a quarter of `min_share` of the rows, so every value reaching `min_share` is
    returned and none below half of it is. Only sketches are shuffled, never the raw values.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share}")
    capacity = math.ceil(4 * _ERROR_TIMES_CAPACITY / min_share)
    top_k = math.ceil(2 / min_share)
    partial_df = df.groupBy(sketch_merge_bucket()).agg(
        count("*").alias("_rows"),
        *(
            call_function("approx_top_k_accumulate", col(name), lit(capacity)).alias(
                name
            )
            for name in columns
        ),
    )
    merged_df = (
        partial_df.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("total_rows"),
            call_function("approx_top_k_combine", col("sketch"), lit(capacity)).alias(
                "sketch"
            ),
        )
    )
    estimates = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    )
    return merged_df.select(
        "column_name", estimates.alias("value", "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
