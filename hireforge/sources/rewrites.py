"""Crash-safe overwrites of a table with rows derived from that same table.

Spark's overwrite deletes the old files before the new ones are in place. To avoid data loss, the new rows are first
staged next to the table along with a receipt file, from which any later run can replay the overwrite.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, when

from hireforge.sources.files import NO_SUCCESS_MARKER, OwnedFolder
from hireforge.sources.tables import Table


def rewrite(
    table: Table, df: DataFrame, partitions: Iterable = (), token: str | None = None
) -> None:
    """Overwrite the given partitions with `df`, or the whole table if it is unpartitioned.

    Jobs must call `finish_rewrite` before reading the table. Pass a `token` to check completion with `was_rewritten`.
    """
    _overwrite_from_staging(
        table,
        _write_to_staging(table, df),
        token,
        partitions=list(map(str, partitions)),
    )


def rewrite_changed_partitions(
    table: Table, df: DataFrame, is_changed: Column, token: str
) -> list[int]:
    """Rewrite only the partitions with a row matching `is_changed`, and return their integer partition values.

    The changed partitions are collected during the staging write, so `df` is evaluated only once.
    """
    observation = Observation()
    changed_metric = collect_set(when(is_changed, col(table.partition_column))).alias(
        "numbers"
    )
    staging_dir = _write_to_staging(table, df.observe(observation, changed_metric))
    if changed_partitions := sorted(observation.get["numbers"]):
        _overwrite_from_staging(
            table, staging_dir, token, partitions=[], only=changed_partitions
        )
    else:
        staging_dir.remove()
    return changed_partitions


def finish_rewrite(table: Table) -> None:
    """Complete any pending rewrite, such as one left by an interrupted run."""
    receipt = table.rewrite_receipt
    if not receipt.exists():
        return
    state = json.loads(receipt.read_text())
    df = table.spark.read.parquet(str(receipt.parent / state["folder"]))
    if "only" in state:
        df = df.filter(col(table.partition_column).isin(state["only"]))
    if table.partition_column:
        table.replace_partitions(
            df,
            [
                value
                for value in table.partitions()
                if str(value) in state["partitions"]
            ],
        )
    else:
        table.overwrite_version(state["version"], df, state["progress"])
    receipt.rename(receipt.parent / f"{state['token']}.done")


def was_rewritten(table: Table, token: str) -> bool:
    return (table.rewrite_receipt.parent / f"{token}.done").exists()


def _write_to_staging(table: Table, df: DataFrame) -> OwnedFolder:
    table.require_overwritable()
    staging_dir = OwnedFolder(table.rewrite_receipt.parent, "rows")
    try:
        df.write.options(**NO_SUCCESS_MARKER).mode("append").parquet(
            str(staging_dir), compression="zstd"
        )
    except Exception:
        staging_dir.remove()
        raise
    return staging_dir


def _overwrite_from_staging(
    table: Table, staging_dir: OwnedFolder, token: str | None, **scope: list
) -> None:
    state = {"folder": staging_dir.name, "token": token or staging_dir.name, **scope}
    table.rewrite_receipt.write_text(
        json.dumps({**state, "version": table.version, "progress": table.progress})
    )
    finish_rewrite(table)
    staging_dir.remove()
