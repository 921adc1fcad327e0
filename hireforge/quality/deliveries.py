"""Batch-level quality checks for problems that row-level validation cannot detect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lag,
    least,
    sha2,
    struct,
    to_json,
    when,
)

from hireforge.feeds import BATCH_COLUMN
from hireforge.functions.casts import to_id
from hireforge.functions.hashes import split_digest
from hireforge.operators.joins import lookup_join
from hireforge.sources.scratch import ScratchFolder, materialize


def find_duplicate_batches(bronze_df: DataFrame) -> DataFrame:
    """Find batches with the same rows as an earlier batch, in any order, indicating that an ingest ran twice.

    Only batches whose row count matches another's are fully scanned. Each is fingerprinted by summing its rows'
    240-bit hashes, so only one row per batch and input task is shuffled. Returns process_date, row_count and
    first_ingested, the earliest batch with the same content.
    """
    # Both windows operate on one row per batch.
    batch_sizes_df = (
        bronze_df.groupBy(BATCH_COLUMN)
        .count()
        .withColumn("of_that_size", count("*").over(Window.partitionBy("count")))
    )
    candidates_df = lookup_join(
        bronze_df,
        materialize(batch_sizes_df).filter(col("of_that_size") > 1),
        [BATCH_COLUMN],
        "left_semi",
    )
    record_json = to_json(
        struct(*(name for name in bronze_df.columns if name != BATCH_COLUMN))
    )
    hashed_df = candidates_df.select(
        BATCH_COLUMN, sha2(record_json, 256).alias("digest")
    )
    hash_sums = (F.sum(word.cast("decimal(28,0)")) for word in split_digest("digest"))
    fingerprints_df = hashed_df.groupBy(BATCH_COLUMN).agg(
        count("*").alias("row_count"), array(*hash_sums).alias("content")
    )
    first_ingested = (
        F.min(BATCH_COLUMN)
        .over(Window.partitionBy("row_count", "content"))
        .alias("first_ingested")
    )
    return fingerprints_df.select(BATCH_COLUMN, "row_count", first_ingested).filter(
        col("first_ingested") < col(BATCH_COLUMN)
    )


def compute_distribution_drift(
    bronze_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Measure lookup id distribution drift between consecutive batches, e.g. when a source renumbers its ids.

    `shift` is the total variation distance: the fraction of the batch's rows that would need a different id to match
    the prior distribution. It is 0 for identical distributions and 1 for disjoint ones. Invalid ids count as one id.
    """
    scratch = ScratchFolder(bronze_df.sparkSession)
    ids_df = bronze_df.select(
        BATCH_COLUMN, *(to_id(name).alias(name) for name in id_columns)
    )
    id_counts_df = scratch.materialize(
        ids_df.unpivot(BATCH_COLUMN, list(id_columns), "column_name", "id")
        .groupBy(BATCH_COLUMN, "column_name", "id")
        .count()
    )
    # Each window partition holds one row per batch.
    batch_window = Window.partitionBy("column_name").orderBy(BATCH_COLUMN)
    batch_sizes_df = scratch.materialize(
        id_counts_df.groupBy(BATCH_COLUMN, "column_name")
        .agg(F.sum("count").alias("row_count"))
        .withColumns(
            {
                "prior_batch": lag(BATCH_COLUMN).over(batch_window),
                "prior_row_count": lag("row_count").over(batch_window),
            }
        )
    )
    counts_with_sizes_df = lookup_join(
        id_counts_df, batch_sizes_df, [BATCH_COLUMN, "column_name"], "inner"
    )

    # The overlap of two distributions is the sum of each id's smaller proportion, so only ids in both contribute.
    # Scaling to a common denominator makes the proportions integers, so the sum is order-independent.
    id_window = Window.partitionBy("column_name", "id").orderBy(BATCH_COLUMN)
    row_count, prior_row_count = (
        col(name).cast("decimal(19,0)") for name in ("row_count", "prior_row_count")
    )
    scaled_overlap = least(
        col("count") * prior_row_count, lag("count").over(id_window) * row_count
    )
    in_both_batches = lag(BATCH_COLUMN).over(id_window) == col("prior_batch")
    denominator = row_count * prior_row_count
    return (
        counts_with_sizes_df.withColumn(
            "common", when(in_both_batches, scaled_overlap).otherwise(0)
        )
        .dropna(subset="prior_batch")
        .groupBy(
            BATCH_COLUMN, "column_name", "prior_batch", "row_count", "prior_row_count"
        )
        .agg(
            (
                (denominator - F.sum("common")).cast("double")
                / denominator.cast("double")
            ).alias("shift")
        )
        .drop("prior_row_count")
    )
