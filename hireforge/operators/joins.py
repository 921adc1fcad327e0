"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from hireforge.operators.dedup import has_null_key
from hireforge.operators.sizes import TableSize, get_broadcast_threshold
from hireforge.operators.skew import (
    build_hot_key_filter,
    find_hot_keys,
    get_shuffle_partitions,
)

_JOIN_TYPES = ("inner", "left", "full", "left_semi", "left_anti")

# Salt buckets are hashed to arbitrary tasks, so they must be small to keep the load balanced.
_SALT_BUCKETS_PER_TASK = 32


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    size: TableSize | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, choosing a strategy by lookup size to minimize shuffling.

    - If the lookup fits within the broadcast threshold, it is broadcast and `rows` is not shuffled.
    - If only its keys fit, they are broadcast, and only the matching rows are shuffled.
    - Otherwise both sides are shuffled once.

    Shuffle joins salt hot keys to spread them across tasks. The lookup is measured unless the caller passes an
    upper bound as `size`. Both sides may be scanned more than once, so they should be tables or cheap to compute.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, got {how!r}")
    keys = list(keys)
    lookup_keys_df = lookup.select(keys)
    if how in ("left_semi", "left_anti"):
        lookup = lookup_keys_df

    size = size or TableSize.of(lookup, keys)
    threshold = get_broadcast_threshold(rows.sparkSession)
    lookup_bytes = size.key_bytes if lookup is lookup_keys_df else size.row_bytes
    if lookup_bytes <= threshold:
        return _broadcast_join(rows, lookup, keys, how)

    # A shuffle hash join avoids the sort, but each task must hold its lookup partition in memory.
    lookup = lookup.hint(
        "shuffle_hash"
        if lookup_bytes <= threshold * get_shuffle_partitions(rows)
        else "merge"
    )
    if size.key_bytes > threshold:
        return salted_join(rows, lookup, keys, how)
    matched_df = salted_join(
        rows.join(broadcast(lookup_keys_df), keys, "left_semi"), lookup, keys, how
    )
    if how == "inner":
        return matched_df
    return matched_df.unionByName(
        rows.join(broadcast(lookup_keys_df), keys, "left_anti"),
        allowMissingColumns=True,
    )


def bucket_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join a table bucketed by `keys` to a `lookup` with one row per key, shuffling only the lookup.

    Each bucket is joined in a single task, so hot keys are joined separately, with one task per input split.
    """
    keys, is_hot = list(keys), build_hot_key_filter(rows, keys)
    if is_hot is None:
        return rows.join(lookup, keys, "full")
    regular_df = rows.filter(~is_hot).join(lookup.filter(~is_hot), keys, "full")
    # Only one row per hot key is broadcast.
    hot_df = _broadcast_join(
        rows.filter(is_hot), lookup.filter(is_hot & ~has_null_key(keys)), keys, "full"
    )
    return regular_df.unionByName(hot_df).unionByName(
        lookup.filter(is_hot & has_null_key(keys)), allowMissingColumns=True
    )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if how != "full":
        return rows.join(broadcast(lookup), keys, how)
    # Spark cannot broadcast either side of a full outer join, so rescan the key columns to find unmatched lookup rows.
    matched_df = rows.join(broadcast(lookup.select(keys)), keys, "left_semi")
    return _union_unmatched(
        rows.join(broadcast(lookup), keys, "left"), lookup, matched_df, keys
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys split into small salt buckets, replicating only those keys' lookup rows once per bucket."""
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(lookup, keys, how)

    is_hot = hot_keys.condition
    num_salts = hot_keys.pieces(
        1 / (_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows))
    )
    # Including the input partition ID spreads out even identical rows. Unlike a random salt, this one is stable
    # when a lost task is recomputed, regardless of row order.
    salt = when(
        is_hot, pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    ).otherwise(0)
    salted_df = rows.withColumns({"_salt": salt, "_is_row": lit(True)})
    replicated_df = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    joined_df = salted_df.join(replicated_df, [*keys, "_salt"], how)
    if how != "full":
        return joined_df.drop("_salt", "_is_row")
    # A lookup row unmatched for one salt may match for another, so unmatched hot keys are found separately.
    filtered_df = joined_df.filter(isnotnull("_is_row") | ~is_hot).drop(
        "_salt", "_is_row"
    )
    return _union_unmatched(
        filtered_df, lookup.filter(is_hot), rows.filter(is_hot), keys
    )


def _union_unmatched(
    joined_df: DataFrame, lookup: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame:
    unmatched_df = lookup.join(rows.select(keys).distinct(), keys, "left_anti")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
