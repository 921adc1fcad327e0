"""Incrementally maintain the quarterly hires mart from the bronze stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hireforge.feeds import HIRES
from hireforge.marts.quarters import REPORT_YEAR, apply_count_delta, hires_by_quarter
from hireforge.operators.combine import union_by_name
from hireforge.operators.conform import cast_bronze_batches
from hireforge.operators.dedup import replay_batches
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import Table, TableSpec
from hireforge.streaming.current import (
    DEFAULT_SLICES,
    upsert_versions,
    current_versions_spec,
)
from hireforge.streaming.increments import MicroBatch, StreamSource, start
from hireforge.warehouse import HIRES_BY_QUARTER

LIVE_HIRES_BY_QUARTER = TableSpec("gold_live_hires_by_quarter", HIRES_BY_QUARTER.schema)


def counted_versions_spec(num_slices: int = DEFAULT_SLICES) -> TableSpec:
    """Return the spec of the table that tracks which version of each hire the live mart counts."""
    return current_versions_spec(
        "counted_hires", HIRES.silver_schema, HIRES.keys, num_slices
    )


def maintain_quarter_mart(
    spark: SparkSession,
    source: StreamSource,
    departments: DataFrame,
    jobs: DataFrame,
    gold_table: str,
    versions_table: str,
    year: int = REPORT_YEAR,
) -> StreamingQuery:
    """Aggregate hires from the bronze stream into an initially empty mart. Corrections retract the previous count.

    Create `versions_table` from `counted_versions_spec`. A micro-batch containing only stale or duplicate rows
    leaves all tables unchanged.
    """
    gold = Table(spark, gold_table)
    versions = Table(spark, versions_table)

    def update_counts(micro_batch: MicroBatch) -> None:
        with ScratchFolder(spark) as scratch:
            typed_df = cast_bronze_batches(micro_batch.rows, HIRES)
            changes_df = upsert_versions(
                versions,
                replay_batches(typed_df, HIRES.keys),
                typed_df,
                HIRES.keys,
                micro_batch.token,
                scratch,
            )
            if changes_df is not None:
                signs = {"new": 1, "old": -1}
                signed_df = union_by_name(
                    changes_df.select(f"{side}.*", lit(signs[side]).alias("sign"))
                    for side in signs
                )
                delta_df = hires_by_quarter(
                    signed_df, departments, jobs, year, col("sign")
                )
                micro_batch.replace_once(
                    gold, lambda mart_df: apply_count_delta(mart_df, delta_df)
                )

    return start(source.table_rows(spark, HIRES.bronze_schema), source, update_counts)
