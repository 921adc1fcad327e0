"""Reconciliation of keys, row counts, null counts and values between bronze and silver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.operators.combine import join_summaries
from hireforge.operators.conform import cast_bronze_batches, typed_value
from hireforge.operators.dedup import get_latest_records, repeated_keys
from hireforge.operators.joins import lookup_join
from hireforge.operators.sizes import materialize_with_size
from hireforge.sources.scratch import ScratchFolder


def summarize_layers(
    bronze_df: DataFrame, silver_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single row of metrics for the three standard checks, scanning each table once.

    Bronze is first deduplicated to the latest record per raw key. The columns are bronze_keys, silver_rows,
    repeated_keys (in silver) and null_counts, an array of (column_name, bronze_nulls, silver_nulls).
    """
    column_names = silver_df.columns
    bronze_stats_df = get_latest_records(bronze_df, keys).agg(
        count("*").alias("bronze_keys"), *_null_counts("bronze", column_names)
    )
    key_stats_df = silver_df.groupBy(*keys).agg(
        count("*").alias("_rows"), *_null_counts("silver", column_names)
    )
    silver_stats_df = key_stats_df.agg(
        _sum_or_zero("_rows").alias("silver_rows"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
        *(
            _sum_or_zero(f"silver_nulls_{name}").alias(f"silver_nulls_{name}")
            for name in column_names
        ),
    )
    return join_summaries(bronze_stats_df, silver_stats_df).select(
        "bronze_keys",
        "silver_rows",
        "repeated_keys",
        _null_count_pairs(column_names).alias("null_counts"),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count` and its number of distinct rows (`versions`).

    Keys are counted first so that full rows are shuffled only for duplicate keys.
    """
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys).alias("_key")
    duplicate_keys_df, size = materialize_with_size(
        repeated_keys(df, keys).select(join_key),
        ["_key"],
        ScratchFolder(df.sparkSession),
    )
    duplicates_df = lookup_join(
        df.select("*", join_key), duplicate_keys_df, ["_key"], "left_semi", size
    )
    versions_df = duplicates_df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return versions_df.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("versions")
    )


def compare_row_counts(
    bronze_df: DataFrame, silver_df: DataFrame, feed: Feed
) -> DataFrame:
    """Compare bronze's distinct raw key count with silver's row count, including counts that explain a mismatch.

    Distinct raw keys can cast to the same value ('1' and '01'), and silver can accumulate null and duplicate keys.
    """
    keys = list(feed.keys)
    raw_key_counts_df = (
        bronze_df.select(keys)
        .distinct()
        .groupBy(*(typed_value(feed.silver_schema[key]) for key in keys))
        .count()
    )
    bronze_stats_df = raw_key_counts_df.agg(
        _sum_or_zero("count").alias("bronze_keys"),
        count_if(_all_keys_not_null(keys)).alias("bronze_cast_keys"),
    )
    silver_stats_df = (
        silver_df.groupBy(keys)
        .count()
        .agg(
            _sum_or_zero("count").alias("silver_rows"),
            count_if(_all_keys_not_null(keys)).alias("silver_keys"),
            _sum_or_zero(when(~_all_keys_not_null(keys), col("count"))).alias(
                "silver_null_rows"
            ),
        )
    )
    passed = (col("bronze_keys") == col("silver_rows")).alias("passed")
    return join_summaries(bronze_stats_df, silver_stats_df).select(
        "bronze_keys",
        "silver_rows",
        passed,
        "bronze_cast_keys",
        "silver_keys",
        "silver_null_rows",
    )


def compare_null_counts(
    bronze_df: DataFrame, silver_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare per-column null counts in the latest raw records and silver. A mismatch means casting lost values."""
    column_names = silver_df.columns
    bronze_stats_df = get_latest_records(bronze_df, keys).agg(
        *_null_counts("bronze", column_names)
    )
    null_counts_df = join_summaries(
        bronze_stats_df, silver_df.agg(*_null_counts("silver", column_names))
    ).select(inline(_null_count_pairs(column_names)))
    return null_counts_df.withColumn(
        "passed", col("bronze_nulls") == col("silver_nulls")
    )


def reconcile_rows(bronze_df: DataFrame, silver_df: DataFrame, feed: Feed) -> DataFrame:
    """Return non-null keys that are 'missing', 'extra' or 'different' in silver versus the latest bronze records.

    Silver is aggregated to each column's min and max per key. Some row differs from the expected value if and
    only if the min or max does, so the join stays one-to-one even for heavily duplicated keys.
    """
    keys = list(feed.keys)
    expected_df = get_latest_records(
        cast_bronze_batches(bronze_df, feed).dropna(subset=keys), keys
    )
    actual_df = (
        silver_df.dropna(subset=keys)
        .groupBy(keys)
        .agg(count("*").alias("silver_rows"), *min_max_aggregates(feed.values))
    )
    differing_columns = concat_matching_names(
        {
            name: (col(f"min_{name}") != _wrap_in_struct(name))
            | (col(f"max_{name}") != _wrap_in_struct(name))
            for name in feed.values
        }
    )
    in_both_layers = isnotnull("silver_rows") & isnotnull(BATCH_COLUMN)
    finding = (
        when(in_both_layers, "different")
        .when(isnull("silver_rows"), "missing")
        .otherwise("extra")
    )
    comparison_df = expected_df.join(actual_df, keys, "full").select(
        *keys,
        finding.alias("finding"),
        coalesce("silver_rows", lit(0)).alias("silver_rows"),
        BATCH_COLUMN,
        when(in_both_layers, differing_columns).alias("differing_columns"),
    )
    return comparison_df.filter(~col("differing_columns").eqNullSafe(""))


def min_max_aggregates(column_names: Sequence[str]) -> list[Column]:
    """Build `min_<name>` and `max_<name>` aggregates that treat null as a value. They differ if a group's values do."""
    return [
        agg_func(_wrap_in_struct(name)).alias(f"{prefix}_{name}")
        for name in column_names
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string column of the names whose condition is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def _wrap_in_struct(column_name: str) -> Column:
    return struct(col(column_name).alias("value"))


def _all_keys_not_null(keys: Sequence[str]) -> Column:
    return least(lit(True), *map(isnotnull, keys))


def _sum_or_zero(column: str | Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def _null_counts(layer: str, column_names: Sequence[str]) -> list[Column]:
    return [
        count_if(isnull(name)).alias(f"{layer}_nulls_{name}") for name in column_names
    ]


def _null_count_pairs(column_names: Sequence[str]) -> Column:
    pairs = (
        struct(
            lit(name).alias("column_name"),
            col(f"bronze_nulls_{name}").alias("bronze_nulls"),
            col(f"silver_nulls_{name}").alias("silver_nulls"),
        )
        for name in column_names
    )
    return array(*pairs)
