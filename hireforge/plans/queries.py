"""Dry runs of the write jobs against a folder of tables.

Each function runs the real job in a scratch warehouse and returns its output, so the job's
effect can be inspected before it runs on live tables. The input folder is never modified.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from hireforge.concurrency import run_for_each
from hireforge.feeds import BATCH_COLUMN, DEPARTMENTS, FEEDS, HIRES, JOBS, LOOKUPS, Feed
from hireforge.folder import HIRE_CORRECTIONS, HIRE_FILE_LINES, ScratchWarehouse
from hireforge.functions.casts import to_id
from hireforge.marts.quarters import QUARTERS, REPORT_YEAR
from hireforge.operators.batches import cluster_by_batch
from hireforge.operators.combine import (
    union_feed_reports,
    join_summaries,
    union_by_name,
)
from hireforge.operators.conform import conform_to_schema
from hireforge.operators.upsert import ACTION
from hireforge.plans import (
    buckets,
    checks,
    erasure,
    full_run,
    gold,
    repairs,
    retention,
    setup,
    slices,
)
from hireforge.plans.gated_merge import gated_merge
from hireforge.plans.merge import (
    MergeCounts,
    merge,
    merge_since_last_success,
    rebuild_silver,
)
from hireforge.plans.screening import (
    REJECTED_LINES,
    SEEN_FILES,
    ingest_new_files,
    ingest_valid_lines,
)
from hireforge.sources.literals import create_literal_df
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import (
    BIGINT,
    DATE,
    DEPARTMENTS_ABOVE_MEAN,
    HIRES_BY_QUARTER,
    INT,
    RUN_LOG,
    TEXT,
    TIME,
    CHECK_RESULTS,
    LayeredWarehouse,
    bronze_of,
    columns,
    core_table_specs,
    quarantine_spec,
    silver_of,
)

NARROW_HIRES = TableSpec(
    "narrow_hires", columns(job_id=INT, department_id=INT, id=INT, datetime=DATE)
)
SILVER_SLICES = 64
NAME_CUTOFF = date(2020, 1, 1)


def setup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the folder's tables into a new warehouse, rerun setup, and list every column with its row count."""
    scratch = ScratchWarehouse(spark, folder)
    setup.set_up(spark, scratch.warehouse)
    scratch.copy_all(
        spec
        for spec in core_table_specs()
        if spec not in (HIRES_BY_QUARTER, DEPARTMENTS_ABOVE_MEAN)
    )
    setup.set_up(spark, scratch.warehouse)
    return setup.describe_tables(
        spark, map(scratch.warehouse.name, core_table_specs())
    ).drop("null_count")


def layered_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create one schema per layer, load them from the folder's bronze tables, and list row and null counts per column."""
    scratch = ScratchWarehouse(spark, folder)
    warehouse = LayeredWarehouse(
        f"{spark.catalog.currentCatalog()}.{scratch.warehouse.database}_",
        scratch.warehouse.root,
    )
    setup.set_up(spark, warehouse)

    def load_bronze(feed: Feed) -> None:
        Table(spark, warehouse.bronze(feed.name)).append(
            cluster_by_batch(scratch.source.bronze(feed))
        )

    def describe_table(spec: TableSpec) -> DataFrame:
        layer, _ = warehouse.place(spec.name)
        return setup.describe_tables(spark, [warehouse.name(spec)]).select(
            lit(layer).alias("layer"), "*"
        )

    run_for_each(spark, load_bronze, FEEDS)
    full_run.load_from_bronze(spark, warehouse)
    return union_by_name(map(describe_table, core_table_specs()))


def ingest_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the valid lines of the pending hire files, and return the rejected lines with their rejection reason."""
    scratch = ScratchWarehouse(spark, folder)
    lines_df = scratch.source.read(HIRE_FILE_LINES)
    bronze_table = scratch.empty(bronze_of(HIRES))
    quarantine_table = scratch.empty(REJECTED_LINES)
    ingest_valid_lines(
        lines_df,
        HIRES,
        bronze_table,
        quarantine_table,
        f"ingest_{HIRES.name}",
        scratch.empty(RUN_LOG),
    )
    return spark.table(quarantine_table)


def ingest_skip_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the hire files, skipping duplicates, and return the outcome for each file."""
    scratch = ScratchWarehouse(spark, folder)
    lines_df = scratch.source.read(HIRE_FILE_LINES)
    bronze_table = scratch.empty(bronze_of(HIRES))
    seen_files_table = scratch.empty(SEEN_FILES)
    ingest_new_files(
        lines_df,
        HIRES,
        bronze_table,
        seen_files_table,
        f"ingest_{HIRES.name}",
        scratch.empty(RUN_LOG),
    )
    return spark.table(seen_files_table).drop("fingerprint", "load_no")


def conform_to_target_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform all bronze hires to a narrower schema with 32-bit ids and a date-typed column."""
    scratch = ScratchWarehouse(spark, folder)
    return conform_to_schema(
        scratch.source.bronze(HIRES), spark.table(scratch.empty(NARROW_HIRES)).schema
    )


def merge_hired_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver hires after merging the latest bronze batch."""
    scratch = ScratchWarehouse(spark, folder)
    _merge_newest(scratch, HIRES)
    return spark.table(scratch.warehouse.silver(HIRES.name))


def merge_lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return both silver lookup tables after merging their latest bronze batches."""
    scratch = ScratchWarehouse(spark, folder)
    run_for_each(spark, lambda feed: _merge_newest(scratch, feed), LOOKUPS)
    return union_feed_reports(
        LOOKUPS,
        lambda feed: spark.table(scratch.warehouse.silver(feed.name)).toDF(
            "id", "label"
        ),
    )


def merge_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Merge hires on id and hire time, so that a rehire inserts a row, and return each silver row with its action."""
    scratch = ScratchWarehouse(spark, folder)
    trail_table = scratch.empty(
        TableSpec("merge_trail", HIRES.silver_schema.add(ACTION, TEXT))
    )
    _merge_newest(scratch, replace(HIRES, keys=("id", "datetime")), trail_table)
    return spark.table(trail_table)


def merge_touched_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket silver hires by key, merge the latest batch with a bucketed join, and return the result."""
    scratch = ScratchWarehouse(spark, folder)
    buckets.bucket_silver(
        spark,
        HIRES,
        scratch.adopt(silver_of(HIRES)),
        2 * spark.sparkContext.defaultParallelism,
    )
    _merge_newest(scratch, HIRES)
    return spark.table(scratch.warehouse.silver(HIRES.name))


def merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Partition silver hires into key slices, merge pending corrections into only the affected slices, and return the result."""
    scratch = ScratchWarehouse(spark, folder)
    corrections_table = scratch.view(HIRE_CORRECTIONS)
    log_table = scratch.empty(RUN_LOG)
    silver_table = scratch.empty(slices.sliced_spec(silver_of(HIRES), SILVER_SLICES))
    slices.fill_slices(spark, HIRES, scratch.view(silver_of(HIRES)), silver_table)
    slices.merge_into_slices(
        spark,
        corrections_table,
        silver_table,
        HIRES.name,
        "merge_corrections",
        log_table,
        batches=Table.read,
    )
    return spark.table(silver_table).select(*HIRES.columns)


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each feed's latest batch and report source, duplicate, updated, inserted and untouched row counts."""
    scratch = ScratchWarehouse(spark, folder)
    metric_names = (
        "source_rows",
        "duplicate_rows",
        "updated",
        "inserted",
        "kept",
        "affected",
        "target_rows",
    )

    def merge_feed(feed: Feed) -> tuple:
        counts = _merge_newest(scratch, feed)
        return feed.name, *(getattr(counts, metric) for metric in metric_names)

    schema = columns(feed=TEXT, **dict.fromkeys(metric_names, BIGINT))
    return create_literal_df(spark, run_for_each(spark, merge_feed, FEEDS), schema)


def merge_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver hires after merging all batches since the last successful merge in the run log."""
    scratch = ScratchWarehouse(spark, folder)
    bronze_table = scratch.view(bronze_of(HIRES))
    silver_table = scratch.adopt(silver_of(HIRES))
    merge_since_last_success(
        spark,
        bronze_table,
        silver_table,
        HIRES.name,
        f"merge_{HIRES.name}",
        scratch.copy(RUN_LOG),
    )
    return spark.table(silver_table)


def silver_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver hires from all bronze batches and return each row with its source batch."""
    scratch = ScratchWarehouse(spark, folder)
    bronze_table = scratch.view(bronze_of(HIRES))
    silver_table = scratch.empty(silver_of(HIRES))
    log_table = scratch.empty(RUN_LOG)
    trail_table = scratch.empty(
        TableSpec("rebuild_trail", HIRES.silver_schema.add(BATCH_COLUMN, TIME))
    )
    rebuild_silver(
        spark,
        bronze_table,
        silver_table,
        HIRES.name,
        f"rebuild_{HIRES.name}",
        log_table,
        trail_table=trail_table,
    )
    return spark.table(trail_table)


def silver_collapse_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate silver hires by id and return the retained rows, then the removed duplicates with their counts."""
    scratch = ScratchWarehouse(spark, folder)
    silver_table = scratch.adopt(silver_of(HIRES))
    duplicates_table = scratch.empty(repairs.removed_duplicates_spec(HIRES))
    repairs.collapse_repeated_keys(spark, HIRES, silver_table, duplicates_table)
    deduplicated_df = spark.table(silver_table).withColumns(
        {"copies": lit(1).cast(BIGINT), "kept": lit(True)}
    )
    return deduplicated_df.unionByName(
        spark.table(duplicates_table).withColumn("kept", lit(False))
    )


def silver_restore_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Restore from bronze the missing departments and jobs that hires reference, and return them with their hire counts."""
    scratch = ScratchWarehouse(spark, folder)
    hires_table = scratch.view(silver_of(HIRES))

    def restore_lookup(feed: Feed) -> DataFrame:
        bronze_table = scratch.view(bronze_of(feed))
        silver_table = scratch.adopt(silver_of(feed))
        return repairs.restore_lookup_entries(
            spark, feed, bronze_table, silver_table, hires_table
        ).toDF("id", "label", BATCH_COLUMN, "hires")

    return union_feed_reports(LOOKUPS, restore_lookup)


def qc_gated_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the hires batches into an empty silver table, quarantining those with too many cast failures."""
    scratch = ScratchWarehouse(spark, folder)
    return gated_merge(
        spark,
        HIRES,
        bronze_table=scratch.view(bronze_of(HIRES)),
        silver_table=scratch.empty(silver_of(HIRES)),
        quarantine_table=scratch.empty(quarantine_spec(HIRES)),
        verdict_table=scratch.empty(CHECK_RESULTS),
        task_name=f"gated_merge_{HIRES.name}",
        log_table=scratch.empty(RUN_LOG),
    )


def quality_check_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the three bronze-to-silver quality checks on all feeds and return the results."""
    scratch = ScratchWarehouse(spark, folder)
    bronze_tables = {feed: scratch.view(bronze_of(feed)) for feed in FEEDS}
    silver_tables = {feed: scratch.view(silver_of(feed)) for feed in FEEDS}
    results_table = scratch.empty(CHECK_RESULTS)
    checks.run_checks(spark, bronze_tables, silver_tables, results_table)
    return spark.table(results_table)


def withdraw_bad_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver hires after rolling back the batch with the most invalid department ids."""
    scratch = ScratchWarehouse(spark, folder)
    bronze_table = scratch.copy(bronze_of(HIRES))
    silver_table = scratch.adopt(silver_of(HIRES))
    bad_batch_time = repairs.find_batch_with_most_nulls(
        scratch.source.bronze(HIRES), HIRES, "department_id"
    )
    if bad_batch_time is not None:
        repairs.withdraw_batch(
            spark,
            HIRES,
            bad_batch_time,
            bronze_table,
            silver_table,
            scratch.empty(quarantine_spec(HIRES)),
        )
    return spark.table(silver_table)


def bronze_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Purge superseded bronze hires that are over a year old, and report the deletions per batch."""
    return retention.purge_superseded(
        spark, HIRES, ScratchWarehouse(spark, folder).copy(bronze_of(HIRES))
    )


def erase_expired_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze and silver hires after erasing the names of employees last hired before 2020."""
    scratch = ScratchWarehouse(spark, folder)
    tables = scratch.copy_all([bronze_of(HIRES), silver_of(HIRES)])
    erasure.erase_names(
        spark, NAME_CUTOFF, *tables, "erase_names", scratch.empty(RUN_LOG)
    )
    bronze_df, silver_df = (
        Table(spark, name).read().withColumn("id", to_id("id")) for name in tables
    )
    output_columns = "id", "name", "datetime"
    return bronze_df.select(
        lit("bronze").alias("layer"), *output_columns, BATCH_COLUMN
    ).unionByName(
        silver_df.select(lit("silver").alias("layer"), *output_columns),
        allowMissingColumns=True,
    )


def gold_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the quarter mart: hires in the report year per department, job and quarter."""
    scratch = ScratchWarehouse(spark, folder)
    mart_table = scratch.empty(HIRES_BY_QUARTER)
    gold.load_quarter_mart(spark, _silver_views(scratch), mart_table)
    return spark.table(mart_table)


def gold_departments_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the above-mean mart: departments whose all-time hire count exceeds the report year's mean."""
    scratch = ScratchWarehouse(spark, folder)
    mart_table = scratch.empty(DEPARTMENTS_ABOVE_MEAN)
    gold.load_above_mean_mart(
        spark,
        scratch.view(silver_of(HIRES)),
        scratch.view(silver_of(DEPARTMENTS)),
        mart_table,
    )
    return spark.table(mart_table)


def load_gold_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load both marts in one logged run, and return each mart's row count and total hires with the run's log entry."""
    scratch = ScratchWarehouse(spark, folder)
    quarter_table, above_mean_table, log_table = map(
        scratch.empty, (HIRES_BY_QUARTER, DEPARTMENTS_ABOVE_MEAN, RUN_LOG)
    )
    gold.load_gold(
        spark,
        _silver_views(scratch),
        quarter_table,
        above_mean_table,
        "load_gold",
        log_table,
    )
    log_entry_df = spark.table(log_table).select(
        "status", "error_msg", "source_count", "target_count"
    )

    def summarize_mart(spec: TableSpec, *count_columns: str) -> DataFrame:
        totals_df = spark.table(scratch.warehouse.name(spec)).agg(
            lit(spec.name.removeprefix("gold_")).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(sum(map(col, count_columns))), lit(0)).alias("hires"),
        )
        return join_summaries(totals_df, log_entry_df)

    return union_by_name(
        [
            summarize_mart(HIRES_BY_QUARTER, *QUARTERS),
            summarize_mart(DEPARTMENTS_ABOVE_MEAN, "hired"),
        ]
    )


def hires_by_quarter_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the quarter mart for all years, reload the report year, and return the full mart."""
    scratch = ScratchWarehouse(spark, folder)
    silver_tables = _silver_views(scratch)
    mart_table = scratch.empty(gold.HIRES_BY_YEAR)
    gold.load_quarter_mart_years(spark, silver_tables, mart_table)
    gold.load_quarter_mart_years(spark, silver_tables, mart_table, [REPORT_YEAR])
    return spark.table(mart_table).select("hire_year", *HIRES_BY_QUARTER.schema.names)


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quarter mart, merge the latest hires batch, and return the mart rows changed by the incremental refresh."""
    scratch = ScratchWarehouse(spark, folder)
    silver_tables = _silver_views(scratch)._replace(
        hires=scratch.adopt(silver_of(HIRES))
    )
    bronze_table = scratch.view(bronze_of(HIRES))
    mart_table = scratch.empty(HIRES_BY_QUARTER)
    log_table = scratch.empty(RUN_LOG)
    gold.load_quarter_mart(spark, silver_tables, mart_table)
    return gold.merge_and_refresh_quarter_mart(
        spark, bronze_table, silver_tables, mart_table, f"merge_{HIRES.name}", log_table
    )


def hire_details_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the drill-down export: every silver hire with its date, quarter and lookup names."""
    scratch = ScratchWarehouse(spark, folder)
    export_table = scratch.empty(gold.HIRE_DETAILS)
    gold.export_hire_details(spark, _silver_views(scratch), export_table)
    return spark.table(export_table).drop(gold.HIRE_DETAILS.partition_column)


def _merge_newest(
    scratch: ScratchWarehouse, feed: Feed, trail_table: str | None = None
) -> MergeCounts:
    bronze_table = scratch.view(bronze_of(feed))
    silver_table = scratch.adopt(silver_of(feed))
    log_table = scratch.empty(RUN_LOG)
    task_name = f"merge_{feed.name}"
    return merge(
        scratch.spark,
        bronze_table,
        silver_table,
        feed.name,
        task_name,
        log_table,
        trail_table=trail_table,
        feeds=[feed],
    )


def _silver_views(scratch: ScratchWarehouse) -> gold.SilverTables:
    return gold.SilverTables(
        *(scratch.view(silver_of(feed)) for feed in (HIRES, DEPARTMENTS, JOBS))
    )
