"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

HOT_KEY_ROWS_CONF = "spark.hireforge.hotKeyRows"
"""Session config key for the minimum row count at which a key is worth splitting."""

_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLE_ROWS_PER_HOT_KEY = 40


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, each with its share of the rows."""

    key_hash: Column
    shares: Mapping[int, float]

    @property
    def condition(self) -> Column:
        """A predicate for rows with a hot key. Never evaluates to null."""
        return self.key_hash.isin(list(self.shares))

    def pieces(self, max_share: float) -> Column:
        """Return the number of salt buckets a row's key needs, each with at most `max_share` of all rows; 1 if not hot."""
        # Round up to powers of two to keep the expression small regardless of the number of hot keys.
        hashes_by_count = defaultdict(list)
        for hash_value, share in self.shares.items():
            hashes_by_count[
                2 ** max(0, math.ceil(math.log2(share / max_share)))
            ].append(hash_value)
        return coalesce(
            *(
                when(self.key_hash.isin(hashes), count)
                for count, hashes in hashes_by_count.items()
            ),
            lit(1),
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that would each fill at least half a shuffle partition, or None if there are none.

    The result is bounded, since there can be at most two such keys per partition. Detection uses a sample of
    the key columns. Sampling affects only the choice of query plan, never the query result.
    """
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / min_rows)
    max_keys = 2 * get_shuffle_partitions(df)
    # Cast so that the hash also matches on tables that store the same keys with different types.
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in df.select(*keys).schema)
    )

    counts_df = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).rollup("key").count()
    )
    candidates_df = counts_df.filter(col("count") >= min_rows * fraction).orderBy(
        desc("count"), "key"
    )
    sample_counts = dict(candidates_df.limit(max_keys + 1).collect())
    total = sample_counts.pop(None, 0)
    shares = {
        key: count / total
        for key, count in sample_counts.items()
        if count * max_keys >= total
    }
    return HotKeys(key_hash, shares) if shares else None


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build the `find_hot_keys` predicate from key values, so scans can skip files with only hot or only regular keys."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return None
    key_rows = df.filter(hot_keys.condition).select(*keys).distinct().collect()
    return _balanced_or(
        [
            reduce(and_, (col(key).eqNullSafe(row[key]) for key in keys))
            for row in key_rows
        ]
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )
