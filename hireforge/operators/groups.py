"""Window calculations over ordered groups, including groups too large for a single task.

A window function processes each group in one task, which works well for regular groups. Hot groups are
instead range-partitioned into blocks of roughly equal size. Each calculation runs per block and is then
combined with a carry value that summarizes the group's other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    least,
    lit,
    reverse,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from hireforge.operators.skew import find_hot_keys, get_shuffle_partitions
from hireforge.sources.scratch import materialize

_BLOCK = "_block"
_CARRY = "_carry"


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupWindow], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` to regular and hot groups separately. It must process each group independently.

    Regular groups are shuffled once for all of the transform's aggregations and windows. Hot groups are not
    repartitioned up front, so they benefit from partial aggregation, and their windows are evaluated in blocks.
    If `rows` is expensive to compute, pass a table with similar group sizes as `sized_by` for skew detection.
    """
    hot_keys = find_hot_keys(rows if sized_by is None else sized_by, keys)
    if hot_keys is None:
        return transform(rows.repartition(*keys), GroupWindow(keys))
    regular_df = transform(
        rows.filter(~hot_keys.condition).repartition(*keys), GroupWindow(keys)
    )
    return regular_df.unionByName(
        transform(rows.filter(hot_keys.condition), BlockedGroupWindow(keys))
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows of a group, with a function to combine partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Aggregate over a window. Look-ahead reverses the sort, as Spark recomputes shrinking frames for every row."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def with_carry(
        self, carry: Column, keys: Sequence[str], order: Sequence[str]
    ) -> Column:
        return self.combine(self.over(self.value, keys, order), carry)


def sum_before(value: Column) -> RunningAggregate:
    """Sum over the preceding rows in the group; 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=False)


def sum_after(value: Column) -> RunningAggregate:
    """Sum over the following rows in the group; 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum non-null value over the following rows in the group."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


@dataclass(frozen=True)
class GroupWindow:
    """Window operations partitioned by `keys`, with each group processed in a single task."""

    keys: Sequence[str]

    def running(
        self, rows: DataFrame, order: Sequence[str], **columns: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates under the given column names. Ties in `order` are broken arbitrarily."""
        results = {
            name: agg.with_carry(lit(None), self.keys, order)
            for name, agg in columns.items()
        }
        return rows.withColumns(results)

    def values_before(
        self,
        rows: DataFrame,
        order: Sequence[str],
        value_column: str,
        count: int,
        output_column: str,
    ) -> DataFrame:
        """Add an array of the non-null `value_column` from up to `count` preceding rows, nearest first."""
        return rows.withColumn(
            output_column, _collect_preceding(value_column, count, self.keys, order)
        )


class BlockedGroupWindow(GroupWindow):
    """A `GroupWindow` that computes the same results with many tasks per group. Intended for a few large groups."""

    def running(
        self, rows: DataFrame, order: Sequence[str], **columns: RunningAggregate
    ) -> DataFrame:
        blocks_df = self._cut(rows, order)
        block_totals = (
            agg.aggregate(agg.value).alias(name) for name, agg in columns.items()
        )
        carries = (
            agg.over(col(name), self.keys, [_BLOCK]).alias(name)
            for name, agg in columns.items()
        )
        with_carry_df = self._with_carry(
            blocks_df,
            blocks_df.groupBy(self._block).agg(*block_totals),
            struct(*carries),
        )
        results = {
            name: agg.with_carry(col(_CARRY)[name], self._block, order)
            for name, agg in columns.items()
        }
        return with_carry_df.withColumns(results).drop(_BLOCK, _CARRY)

    def values_before(
        self,
        rows: DataFrame,
        order: Sequence[str],
        value_column: str,
        count: int,
        output_column: str,
    ) -> DataFrame:
        blocks_df = self._cut(rows, order)
        rank_from_end = row_number().over(
            Window.partitionBy(self._block).orderBy(*map(desc, order))
        )
        tails_df = blocks_df.withColumn("_from_end", rank_from_end).filter(
            col("_from_end") <= count
        )
        tail_values = sort_array(collect_list(struct("_from_end", value_column)))[
            value_column
        ]
        carry = F.slice(
            flatten(_collect_preceding(output_column, count, self.keys, [_BLOCK])),
            1,
            count,
        )
        with_carry_df = self._with_carry(
            blocks_df,
            tails_df.groupBy(self._block).agg(tail_values.alias(output_column)),
            carry,
        )
        values = concat(
            _collect_preceding(value_column, count, self._block, order), _CARRY
        )
        return with_carry_df.withColumn(output_column, F.slice(values, 1, count)).drop(
            _BLOCK, _CARRY
        )

    @property
    def _block(self) -> list[str]:
        return [*self.keys, _BLOCK]

    def _cut(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Range-partition into blocks and materialize them, since recomputation may pick different boundaries."""
        return materialize(
            rows.repartitionByRange(*self.keys, *order).withColumn(
                _BLOCK, spark_partition_id()
            )
        )

    def _with_carry(
        self, blocks_df: DataFrame, summaries_df: DataFrame, carry: Column
    ) -> DataFrame:
        # Wrap the join key in a struct so that null keys also match.
        block_key = struct(*self._block).alias("_of_block")
        # Safe to broadcast: one carry per hot group and per range boundary, so at most three per shuffle partition.
        carries_df = broadcast(summaries_df.select(block_key, carry.alias(_CARRY)))
        # Partition by block ID, since hash partitioning would give some tasks several blocks and others none.
        repartitioned_df = blocks_df.repartitionById(
            get_shuffle_partitions(blocks_df), _BLOCK
        )
        return (
            repartitioned_df.select("*", block_key)
            .join(carries_df, "_of_block")
            .drop("_of_block")
        )


def _collect_preceding(
    value_column: str, count: int, keys: Sequence[str], order: Sequence[str]
) -> Column:
    return reverse(
        collect_list(value_column).over(
            Window.partitionBy(*keys).orderBy(*order).rowsBetween(-count, -1)
        )
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
