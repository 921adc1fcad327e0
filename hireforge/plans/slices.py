"""Tables hash-partitioned by key into slices, so a small batch reads and rewrites only the slices containing its keys.

Nearby integer keys share a slice, because the ids of new hires and their corrections are clustered together.
The trade-off is that merges are not atomic. Slices are replaced one at a time, so readers may see a partial merge,
and an interrupted merge is completed by the next run.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from hireforge.feeds import FEEDS, Feed, find_feed
from hireforge.operators.skew import find_hot_keys
from hireforge.operators.upsert import INSERTED, UPDATED
from hireforge.plans.audit import Step, audited
from hireforge.plans.merge import (
    BatchSelector,
    observe_action_counts,
    newest_batch,
    prepare_merge,
    upsert_into,
)
from hireforge.sources.rewrites import finish_rewrite, rewrite
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import INT

# The partition column name encodes the slice count, so no job can assume a different count.
_SLICE_PREFIX = "slice_of_"
_KEY_LOCALITY_BITS = 12
_ROWS_PER_CHUNK = 250_000


def sliced_spec(spec: TableSpec, num_slices: int) -> TableSpec:
    """Return a table spec with the same data columns, partitioned into `num_slices` slices."""
    if num_slices < 1:
        raise ValueError(f"slices must be at least 1, got {num_slices}")
    slice_column = f"{_SLICE_PREFIX}{num_slices}"
    return TableSpec(
        f"{spec.name}_in_{num_slices}_slices",
        StructType([*spec.schema, StructField(slice_column, INT)]),
        slice_column,
    )


def fill_slices(
    spark: SparkSession, feed: Feed, silver_table: str, sliced_table: str
) -> int:
    """Overwrite a sliced table with the contents of a regular silver table and return the row count."""
    table = Table(spark, sliced_table)
    finish_rewrite(table)
    # Hash values depend on the input type, so cast to the sliced table's schema first.
    silver_df = (
        Table(spark, silver_table)
        .read()
        .to(table.read().drop(_slice_column(table)).schema)
    )
    return table.replace_partitions(
        _repartition_by_slice(silver_df, silver_df, feed.keys, table),
        table.partitions(),
    )


def merge_into_slices(
    spark: SparkSession,
    bronze_table: str,
    sliced_table: str,
    feed_name: str,
    task_name: str,
    log_table: str,
    *,
    batches: BatchSelector = newest_batch,
    feeds: Iterable[Feed] = FEEDS,
) -> list[int]:
    """Upsert bronze rows as the standard merge does, log the run, and return the rewritten slice numbers."""
    with audited(spark, task_name, log_table, Step.FIND_KEYS) as run, ScratchFolder(
        spark
    ) as scratch:
        bronze = Table(spark, bronze_table)
        silver = Table(spark, sliced_table)
        _, merge_source = prepare_merge(
            run, lambda: batches(bronze), silver, find_feed(feed_name, feeds)
        )
        source_df = scratch.materialize(merge_source.rows)
        run.source_count = merge_source.source_rows

        affected_slices = AffectedSlices(silver, source_df, merge_source.keys)
        merged_df, _ = upsert_into(
            silver,
            affected_slices.rows,
            source_df,
            merge_source.keys,
            merge_source.size,
        )
        run.target_count = affected_slices.store_merged(merged_df)
    return affected_slices.numbers


class AffectedSlices:
    """The slices of a table that the keys in `source_df` map to."""

    def __init__(self, table: Table, source_df: DataFrame, keys: Sequence[str]) -> None:
        self._table = table
        self._keys = keys
        slice_column = _slice_column(table)
        finish_rewrite(table)
        self.numbers = sorted(
            _with_slice(source_df, keys, table)
            .agg(collect_set(slice_column))
            .first()[0]
        )
        self.rows = (
            table.read().filter(col(slice_column).isin(self.numbers)).drop(slice_column)
        )

    def grouped(
        self, df: DataFrame, row_count: int, *extra_columns: str
    ) -> GroupedData:
        """Group `df` by slice, key and `extra_columns`, assuming about `row_count` rows and few rows per key.

        The same shuffle also partitions the groups for writing. Large slices are split into chunks for parallelism.
        """
        slice_column = self._table.partition_column
        chunks_per_slice = math.ceil(row_count / len(self.numbers) / _ROWS_PER_CHUNK)
        chunked_df = _with_slice(df, self._keys, self._table).withColumn(
            "_piece", pmod(xxhash64(*self._keys), chunks_per_slice)
        )
        repartitioned_df = chunked_df.repartition(
            len(self.numbers) * chunks_per_slice, slice_column, "_piece"
        )
        return repartitioned_df.groupBy(
            *self._keys, *extra_columns, slice_column, "_piece"
        )

    def store(self, df: DataFrame, token: str | None = None) -> None:
        """Overwrite the affected slices with `df`."""
        if self.numbers:
            rewrite(
                self._table,
                _repartition_by_slice(df, self.rows, self._keys, self._table),
                self.numbers,
                token,
            )

    def store_merged(self, merged_df: DataFrame, token: str | None = None) -> int:
        """Overwrite the affected slices with an upsert result and return the number of rows updated or inserted."""
        action_counts = Observation()
        self.store(observe_action_counts(merged_df, action_counts), token)
        return (
            action_counts.get[UPDATED] + action_counts.get[INSERTED]
            if self.numbers
            else 0
        )


def _repartition_by_slice(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], table: Table
) -> DataFrame:
    """Repartition by slice for writing. Keys that are hot in `reference_df` are salted by input partition id."""
    hot_keys = find_hot_keys(reference_df, keys)
    slice_column = table.partition_column
    salt = (
        lit(0) if hot_keys is None else when(hot_keys.condition, spark_partition_id())
    )
    rebalanced_df = (
        _with_slice(df, keys, table)
        .withColumn("_piece", salt)
        .hint("rebalance", slice_column, "_piece")
    )
    return rebalanced_df.drop("_piece").sortWithinPartitions(slice_column)


def _with_slice(df: DataFrame, keys: Sequence[str], table: Table) -> DataFrame:
    slice_column = _slice_column(table)
    hash_inputs = (
        (
            shiftright(field.name, _KEY_LOCALITY_BITS)
            if isinstance(field.dataType, IntegralType)
            else field.name
        )
        for field in df.select(*keys).schema
    )
    return df.withColumn(
        slice_column,
        pmod(
            xxhash64(*hash_inputs), int(slice_column.removeprefix(_SLICE_PREFIX))
        ).cast("int"),
    )


def _slice_column(table: Table) -> str:
    if not (table.partition_column or "").startswith(_SLICE_PREFIX):
        raise ValueError(
            f"{table.name} is not partitioned by a column named {_SLICE_PREFIX}<number>"
        )
    return table.partition_column
