"""Low-cost alternatives to the exact checks. Each scans its table once and shuffles only sketches or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    input_file_name,
    isnull,
    lit,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    when,
)
from pyspark.sql.types import BinaryType

from hireforge.feeds import BATCH_COLUMN
from hireforge.functions.casts import hire_date, to_id
from hireforge.operators.batches import filter_batches, exclude_batches
from hireforge.operators.sketches import sketch_merge_bucket
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import BIGINT, TEXT, TIME, columns

BATCH_SKETCHES = TableSpec(
    "batch_id_sketches",
    columns(process_date=TIME, row_count=BIGINT, last_file=TEXT, ids=BinaryType()),
)

# Log2 sketch sizes. Standard errors are 0.55% and 0.8%, at 256 KB and 16 KB per sketch respectively.
_THETA_ENTRIES_LOG2 = 15
_HLL_BUCKETS_LOG2 = 14

_LAG_PERCENTILES = (50, 90, 99)


def estimate_key_counts(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return exact row counts for both layers and approximate distinct id counts for each layer and their union.

    Theta sketches depend only on the set of ids, so duplicates and row order do not affect the estimates.
    """
    ids_df = bronze_df.select(
        to_id("id").alias("id"), lit("bronze").alias("layer")
    ).unionByName(silver_df.select("id", lit("silver").alias("layer")))
    partial_sketches_df = ids_df.groupBy("layer", sketch_merge_bucket()).agg(
        count("*").alias("rows"),
        theta_sketch_agg("id", _THETA_ENTRIES_LOG2).alias("ids"),
    )
    layer_filters = {layer: col("layer") == layer for layer in ("bronze", "silver")}
    row_counts = [
        coalesce(F.sum(when(condition, col("rows"))), lit(0)).alias(f"{name}_rows")
        for name, condition in layer_filters.items()
    ]
    merged_sketches = {
        name: theta_union_agg(when(condition, col("ids")), _THETA_ENTRIES_LOG2)
        for name, condition in {**layer_filters, "either": lit(True)}.items()
    }
    key_estimates = [
        theta_sketch_estimate(sketch).alias(f"{name}_keys")
        for name, sketch in merged_sketches.items()
    ]
    return partial_sketches_df.agg(*row_counts, *key_estimates)


def update_batch_sketches(
    spark: SparkSession, bronze_table: str, sketch_table: str
) -> int:
    """Maintain one HLL sketch of ids per batch and return the number of sketches built.

    A sketch is deleted when its batch no longer exists, and rebuilt when the batch's row count or last file changes.
    On a partitioned table both come from file metadata, so no column data is read for unchanged batches.
    """
    sketches = Table(spark, sketch_table)
    bronze_df = Table(spark, bronze_table).read()
    batch_stats = count("*").alias("row_count"), F.max("file").alias("last_file")

    def select_with_file_name(df: DataFrame, *column_names: str) -> DataFrame:
        return df.select(
            *column_names, substring_index(input_file_name(), "/", -1).alias("file")
        )

    current_stats_df = (
        select_with_file_name(bronze_df, BATCH_COLUMN)
        .groupBy(BATCH_COLUMN)
        .agg(*batch_stats)
    )
    stored_sketches_df = sketches.read()
    comparison_df = current_stats_df.withColumn("is_present", lit(True)).join(
        stored_sketches_df, current_stats_df.columns, "full"
    )
    pending_batches, stale_batches = comparison_df.agg(
        *(
            collect_list(when(isnull(marker_column), col(BATCH_COLUMN)))
            for marker_column in ("ids", "is_present")
        )
    ).first()

    id_sketch = hll_sketch_agg(to_id("id"), _HLL_BUCKETS_LOG2).alias("ids")
    partial_sketches_df = (
        select_with_file_name(
            filter_batches(bronze_df, pending_batches), BATCH_COLUMN, "id"
        )
        .groupBy(BATCH_COLUMN, sketch_merge_bucket())
        .agg(*batch_stats, id_sketch)
    )
    new_sketches_df = partial_sketches_df.groupBy(BATCH_COLUMN).agg(
        F.sum("row_count"), F.max("last_file"), hll_union_agg("ids")
    )
    new_sketches_df = new_sketches_df.toDF(*BATCH_SKETCHES.schema.names)
    if stale_batches:
        sketches.replace(
            exclude_batches(stored_sketches_df, stale_batches).unionByName(
                new_sketches_df
            )
        )
    elif pending_batches:
        sketches.append(new_sketches_df)
    return len(pending_batches)


def key_growth(sketches_df: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct id counts using only the stored sketches."""
    # The unpartitioned window holds only one row per batch.
    cumulative_sketch = hll_union_agg("ids").over(Window.orderBy(BATCH_COLUMN))
    return sketches_df.select(
        BATCH_COLUMN,
        "row_count",
        hll_sketch_estimate("ids").alias("batch_ids"),
        hll_sketch_estimate(cumulative_sketch).alias("ids_so_far"),
    )


def compute_arrival_lag(bronze_hires_df: DataFrame) -> DataFrame:
    """Compute the min, max and percentiles of the lag in days from hire date to ingestion, per department id.

    Lags are whole days, so a histogram is as compact as a quantile sketch. Unlike a sketch, it lets many tasks
    aggregate a large department in parallel and gives exact percentiles.
    """
    lag_days = datediff(to_date(BATCH_COLUMN), hire_date()).alias("lag")
    histogram_df = (
        bronze_hires_df.groupBy(to_id("department_id").alias("department_id"), lag_days)
        .count()
        .dropna(subset="lag")
    )
    # Each window partition holds one row per distinct lag.
    department_window = Window.partitionBy("department_id")
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum("count").over(department_window.orderBy("lag")),
            "row_count": F.sum("count").over(department_window),
        }
    )
    percentiles = (
        F.min(
            when(col("so_far") * 100 >= col("row_count") * percent, col("lag"))
        ).alias(f"p{percent}_lag")
        for percent in _LAG_PERCENTILES
    )
    return cumulative_df.groupBy("department_id", "row_count").agg(
        F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"), *percentiles
    )
