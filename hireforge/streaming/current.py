"""Tracks the current version of each streamed record, to distinguish updates from late or duplicate rows.

The state table has one row per record and is partitioned into slices by key. A micro-batch reads only the slices
containing its keys, and rewrites only those with an inserted or updated record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, isnull, lit, struct, when
from pyspark.sql.types import StructType

from hireforge.operators.dedup import null_key_batch
from hireforge.operators.joins import lookup_join
from hireforge.operators.sizes import TableSize, get_broadcast_threshold
from hireforge.plans.slices import AffectedSlices, sliced_spec
from hireforge.sources.rewrites import rewrite_changed_partitions, was_rewritten
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import TEXT, TIME, columns

DEFAULT_SLICES = 32


def current_versions_spec(
    name: str, schema: StructType, keys: Sequence[str], num_slices: int = DEFAULT_SLICES
) -> TableSpec:
    """Return the spec for a stream's state table. Records with a null key are distinguished by their batch."""
    version_schema = StructType([*columns(process_date=TIME), *schema])
    state_fields = columns(
        keyless_batch=TIME, new=version_schema, old=version_schema, increment=TEXT
    )
    return sliced_spec(
        TableSpec(
            f"current_{name}",
            StructType([*(schema[key] for key in keys), *state_fields]),
        ),
        num_slices,
    )


def upsert_versions(
    table: Table,
    deduped_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    token: str,
    scratch: ScratchFolder,
) -> DataFrame | None:
    """Upsert the rows of `deduped_df` that are newer than their stored version, comparing by batch, then by values.

    Return each upserted record as `new` with the `old` version it replaces, or None if nothing changed. A replayed
    micro-batch returns the same result, because each row stores the token of the micro-batch that last changed it.
    `deduped_df` is the deduplicated form of the typed `batch_df`, and is evaluated exactly once.
    """
    affected = AffectedSlices(table, batch_df, keys)
    row_count = batch_df.count()
    can_broadcast = TableSize.of_numbers(
        row_count, len(keys), len(keys)
    ).key_bytes <= get_broadcast_threshold(table.spark)
    if can_broadcast or not row_count or was_rewritten(table, token):
        return _upsert_versions_by_lookup(
            table, affected.rows, scratch.materialize(deduped_df), keys, token, scratch
        )

    # Without a broadcast, each lookup would shuffle the slices, so merge in the shuffle that the write needs anyway.
    union_df = _build_candidate_versions(deduped_df, affected.rows, keys).unionByName(
        affected.rows, allowMissingColumns=True
    )
    agg_exprs = (
        first(name, ignorenulls=True).alias(name)
        for name in ("offered", "new", "old", "increment")
    )
    merged_df = affected.grouped(
        union_df, row_count + affected.rows.count(), "keyless_batch"
    ).agg(*agg_exprs)
    is_changed = col("increment") == token
    slice_col = table.partition_column
    changed = rewrite_changed_partitions(
        table,
        _resolve_versions(merged_df, token).select(table.columns),
        is_changed,
        token,
    )
    return (
        table.read().filter(col(slice_col).isin(changed) & is_changed).drop(slice_col)
        if changed
        else None
    )


def _upsert_versions_by_lookup(
    table: Table,
    state_df: DataFrame,
    deduped_df: DataFrame,
    keys: Sequence[str],
    token: str,
    scratch: ScratchFolder,
) -> DataFrame | None:
    """Upsert by first looking up which records changed, so unchanged slices are read but not rewritten."""
    join_key = struct(*keys, "keyless_batch").alias("_record")

    def filter_by_key(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df.select("*", join_key), lookup_df.select(join_key), ["_record"], how
        ).drop("_record")

    candidates_df = _build_candidate_versions(deduped_df, state_df, keys)
    merged_df = candidates_df.select("*", join_key).join(
        filter_by_key(state_df, candidates_df, "left_semi").select(
            join_key, "new", "old", "increment"
        ),
        "_record",
        "left",
    )
    newer_df = merged_df.filter(_is_candidate_newer() | (col("increment") == token))
    changes_df = scratch.materialize(
        _resolve_versions(newer_df, token).select(state_df.columns)
    )

    changed_slices = AffectedSlices(table, changes_df, keys)
    if not changed_slices.numbers:
        return None
    if not was_rewritten(table, token):
        changed_slices.store(
            filter_by_key(changed_slices.rows, changes_df, "left_anti").unionByName(
                changes_df
            ),
            token,
        )
    return changes_df


def _build_candidate_versions(
    deduped_df: DataFrame, state_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    candidate = struct(*state_df.schema["new"].dataType.names).alias("offered")
    return deduped_df.select(
        *keys, null_key_batch(keys).alias("keyless_batch"), candidate
    )


def _is_candidate_newer() -> Column:
    return isnull("new") | (col("offered") > col("new"))


def _resolve_versions(merged_df: DataFrame, token: str) -> DataFrame:
    """Apply each record's candidate version if it is newer, and otherwise keep the stored state."""
    updates = {"new": col("offered"), "old": col("new"), "increment": lit(token)}
    return merged_df.withColumns(
        {
            name: when(_is_candidate_newer(), value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
