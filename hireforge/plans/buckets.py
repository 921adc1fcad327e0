"""Native Spark bucketing for silver tables whose batches are too large to broadcast.

Merging into a bucketed table shuffles only the batch. Each task joins it with one bucket and writes that bucket of the
next table version, so the merge remains atomic if interrupted. The table keeps its name and columns, and all jobs
preserve its bucket layout.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hireforge.feeds import Feed
from hireforge.operators.skew import build_hot_key_filter
from hireforge.sources.catalog import BucketSpec
from hireforge.sources.tables import Table


def bucket_silver(
    spark: SparkSession, feed: Feed, silver_table: str, num_buckets: int
) -> int:
    """Rewrite the table into `num_buckets` buckets by the feed's keys and return its row count.

    Hot-key rows are not shuffled, so they are written to separate files that their bucket's merge task can skip.
    """
    if num_buckets < 1:
        raise ValueError(f"count must be at least 1, got {num_buckets}")
    silver = Table(spark, silver_table)
    df = silver.read()
    is_hot = build_hot_key_filter(df, feed.keys)
    if is_hot is None:
        repartitioned_df = df.repartition(num_buckets, *feed.keys)
    else:
        repartitioned_df = (
            df.filter(~is_hot)
            .repartition(num_buckets, *feed.keys)
            .unionByName(df.filter(is_hot))
        )
    return silver.replace(
        repartitioned_df, in_buckets=BucketSpec(num_buckets, list(feed.keys))
    )
