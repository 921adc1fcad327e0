"""Combine results from multiple tables into one DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import first, lit

from hireforge.feeds import Feed


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all `dfs`, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_feed_reports(
    feeds: Iterable[Feed], build_report: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Build a report for each feed and union the results, with a leading `feed` column."""
    return union_by_name(with_feed_name(build_report(feed), feed) for feed in feeds)


def with_feed_name(df: DataFrame, feed: Feed) -> DataFrame:
    """Prepend a `feed` column containing the feed name."""
    return df.select(lit(feed.name).alias("feed"), "*")


def join_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine two single-row summaries into one row with the columns of both."""
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.agg(
        *(first(name, ignorenulls=True).alias(name) for name in combined.columns)
    )
