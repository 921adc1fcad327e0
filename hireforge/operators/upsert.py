"""MERGE semantics for DataFrames: update matched rows and insert unmatched rows, without deletes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hireforge.operators.dedup import repeated_keys
from hireforge.operators.joins import lookup_join

ACTION = "action"
UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"

FullJoin = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_DEFAULT_FULL_JOIN = partial(lookup_join, how="full")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    sequence_by: Sequence[str] = (),
    only_changes: bool = False,
    source_is_unique: bool = False,
    join: FullJoin = _DEFAULT_FULL_JOIN,
) -> DataFrame:
    """Return the merged table, with an `action` column marking each row as inserted, updated or kept.

    A source row overwrites every matching target row, even with null values, and is inserted if there is no
    match. Keys containing a null never match. With `sequence_by`, a match is updated only if the source row is
    greater in those columns, so late-arriving and replayed rows are ignored. With `only_changes`, a match that
    already has the source's values is marked as kept.

    Duplicate source keys raise a ValueError; set `source_is_unique` to skip that check. Pass a custom `join`
    to take advantage of a known source size or target layout.
    """
    if not source_is_unique:
        _require_unique_keys(source, keys)
    aliases = _source_column_aliases(target, keys)
    should_update = isnotnull("_offered")
    if sequence_by:
        should_update &= struct(
            *(col(aliases[name]).alias(name) for name in sequence_by)
        ) > struct(*sequence_by)
    if only_changes:
        should_update &= struct(
            *(col(aliases[name]).alias(name) for name in target.columns)
        ) != struct(*target.columns)
    action = (
        when(isnull("_stored"), INSERTED).when(should_update, UPDATED).otherwise(KEPT)
    )

    is_kept = col(ACTION) == KEPT
    merged_columns = (
        when(is_kept, col(name)).otherwise(col(aliases[name])).alias(name)
        for name in target.columns
    )
    return (
        _join_target_and_source(target, source, keys, join)
        .withColumn(ACTION, action)
        .select(*merged_columns, ACTION)
    )


def build_change_feed(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row-level changes that upserting a `source` with unique keys would produce.

    The `change` column is 'insert' for a new row. Each target row whose values would change produces a
    'before' and an 'after' row.
    """
    old_row = struct(*target.columns)
    new_row = struct(
        *(
            col(alias).alias(name)
            for name, alias in _source_column_aliases(target, keys).items()
        )
    )
    changes = when(isnull("_stored"), create_map(lit("insert"), new_row)).when(
        isnotnull("_offered") & (old_row != new_row),
        create_map(lit("before"), old_row, lit("after"), new_row),
    )
    return (
        _join_target_and_source(target, source, keys)
        .select(explode(changes).alias("change", "_row"))
        .select("change", "_row.*")
    )


def _source_column_aliases(target: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Map each column name to its source-side alias in the output of `_join_target_and_source`."""
    return {name: name if name in keys else f"_new_{name}" for name in target.columns}


def _join_target_and_source(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    join: FullJoin = _DEFAULT_FULL_JOIN,
) -> DataFrame:
    """Full outer join both tables. `_stored` is null for source-only rows and `_offered` for target-only rows."""
    aliased_df = source.select(
        *(
            col(name).alias(alias)
            for name, alias in _source_column_aliases(target, keys).items()
        )
    )
    is_present = lit(True)
    return join(
        target.withColumn("_stored", is_present),
        aliased_df.withColumn("_offered", is_present),
        keys,
    )


def _require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    duplicate_key = repeated_keys(source, keys).dropna().first()
    if duplicate_key is not None:
        raise ValueError(
            f"The source has several rows for the key {duplicate_key.asDict()}"
        )
