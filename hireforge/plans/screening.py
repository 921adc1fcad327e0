"""Ingestion jobs with pre-load checks: quarantine invalid lines and skip duplicate files.

Both jobs take a DataFrame of (file_name, landed_at, line_no, line), as returned by `read_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.functions.csv_lines import is_non_blank, parse_csv_lines
from hireforge.functions.hashes import split_digest
from hireforge.operators.groups import apply_per_group, sum_before
from hireforge.operators.joins import lookup_join
from hireforge.plans.audit import Step, audited
from hireforge.quality.lines import validate_lines
from hireforge.sources.landing import source_file_columns, read_text
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import BIGINT, FLAG, INT, TEXT, TIME, columns

REJECTED_LINES = TableSpec(
    "rejected_lines",
    columns(
        file_name=TEXT,
        landed_at=TIME,
        line_no=BIGINT,
        line=TEXT,
        field_count=INT,
        reason=TEXT,
    ),
)
SEEN_FILES = TableSpec(
    "seen_files",
    columns(
        file_name=TEXT,
        landed_at=TIME,
        line_count=BIGINT,
        loaded=FLAG,
        original_name=TEXT,
        original_landed_at=TIME,
        rows_appended=BIGINT,
        fingerprint=TEXT,
        load_no=INT,
    ),
)

_FILE_KEY = ["file_name", "landed_at"]


def read_lines(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Read all of a feed's landed files as numbered lines. Large files are split across tasks."""
    lines_df = read_text(spark, feed_folder).select(
        *source_file_columns(),
        col("_metadata.file_path").alias("part"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    return _with_line_numbers(lines_df, ["part", "split", "row"])


def ingest_valid_lines(
    lines_df: DataFrame,
    feed: Feed,
    bronze_table: str,
    quarantine_table: str,
    task_name: str,
    log_table: str,
) -> int:
    """Append valid records to bronze, quarantine invalid lines, and return the number of accepted records.

    Like the standard ingest, this is not idempotent: rerunning it on the same lines appends them again.
    """
    spark = lines_df.sparkSession
    with audited(spark, task_name, log_table, Step.READ_SOURCE) as run:
        validated_df = validate_lines(lines_df, feed)
        is_valid = isnull("reason")
        rejected_count = Table(spark, quarantine_table).append(
            validated_df.filter(~is_valid).select(REJECTED_LINES.schema.names)
        )
        run.target_count = Table(spark, bronze_table).append(
            _to_bronze(validated_df.filter(is_valid), feed)
        )
        run.source_count = run.target_count + rejected_count
    return run.target_count


def ingest_new_files(
    lines_df: DataFrame,
    feed: Feed,
    bronze_table: str,
    seen_files_table: str,
    task_name: str,
    log_table: str,
) -> int:
    """Ingest files deduplicated by content, regardless of name or date. Return the number of rows appended.

    Each new file's load decision is recorded in `seen_files_table` before its records are appended to bronze.
    If a run fails between the two writes, the next run completes it, so its input must include those files' lines.
    """
    spark = lines_df.sparkSession
    seen_files = Table(spark, seen_files_table)
    bronze = Table(spark, bronze_table)

    def append_original_files(load_no: int) -> int:
        idempotency_token = f"new-files-{load_no}"
        if load_no == 0 or bronze.append_finished(idempotency_token):
            return 0
        originals_df = (
            seen_files.read()
            .filter(col("loaded") & (col("load_no") == load_no))
            .select(_FILE_KEY)
        )
        records_df = parse_csv_lines(
            lookup_join(lines_df, originals_df, _FILE_KEY, "left_semi"),
            feed.file_schema,
        )
        return bronze.append_once(_to_bronze(records_df, feed), idempotency_token)

    with audited(spark, task_name, log_table, Step.READ_SOURCE) as run, ScratchFolder(
        spark
    ) as scratch:
        load_no = seen_files.progress.get("load_no", 0)
        appended_count = append_original_files(load_no)
        seen_files_df = seen_files.read()
        new_files_df = fingerprint_files(
            lookup_join(
                lines_df, seen_files_df.select(_FILE_KEY), _FILE_KEY, "left_anti"
            ),
            scratch,
        )
        if not new_files_df.isEmpty():
            decisions_df = _with_original_file(new_files_df, seen_files_df).withColumn(
                "load_no", lit(load_no + 1)
            )
            seen_files.replace(
                seen_files_df.unionByName(decisions_df), {"load_no": load_no + 1}
            )
            appended_count += append_original_files(load_no + 1)
        run.source_count = run.target_count = appended_count
    return appended_count


def fingerprint_files(lines_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return one row per file with line_count, record_count and an order-sensitive content fingerprint.

    The fingerprint is the XOR of 240-bit hashes of each line and its position, which allows partial aggregation
    across tasks. Only files with gaps in their line numbers are sorted, in order to renumber the lines.
    """
    files_df = scratch.materialize(_compute_fingerprints(lines_df))
    is_contiguous = col("gapless")
    files_with_gaps_df = files_df.filter(~is_contiguous).select(_FILE_KEY)
    if not files_with_gaps_df.isEmpty():
        renumbered_df = _with_line_numbers(
            lookup_join(lines_df, files_with_gaps_df, _FILE_KEY, "left_semi"),
            ["line_no"],
        )
        files_df = scratch.materialize(
            files_df.filter(is_contiguous).unionByName(
                _compute_fingerprints(renumbered_df)
            )
        )
    return files_df.drop("gapless")


def _compute_fingerprints(lines_df: DataFrame) -> DataFrame:
    hashed_df = lines_df.withColumn(
        "digest", sha2(concat_ws(":", "line_no", "line"), 256)
    )
    return hashed_df.groupBy(_FILE_KEY).agg(
        count("*").alias("line_count"),
        count_if(is_non_blank(col("line"))).alias("record_count"),
        concat_ws(
            "-", *(F.hex(bit_xor(word)) for word in split_digest("digest"))
        ).alias("fingerprint"),
        ((F.min("line_no") == 1) & (F.max("line_no") == count("*"))).alias("gapless"),
    )


def _with_original_file(new_files_df: DataFrame, seen_files_df: DataFrame) -> DataFrame:
    """Add each new file's original: the already loaded file with the same content, otherwise the first to land."""
    loaded_files_df = seen_files_df.filter("loaded").select(
        "fingerprint", *_FILE_KEY, lit(False).alias("is_new")
    )
    candidates_df = loaded_files_df.unionByName(
        new_files_df.select("fingerprint", *_FILE_KEY, lit(True).alias("is_new"))
    )
    original_file = F.min(struct("is_new", "landed_at", "file_name"))
    originals_df = candidates_df.groupBy("fingerprint").agg(
        original_file["file_name"].alias("original_name"),
        original_file["landed_at"].alias("original_landed_at"),
    )
    is_original = (col("file_name") == col("original_name")) & (
        col("landed_at") == col("original_landed_at")
    )
    return (
        lookup_join(new_files_df, originals_df, ["fingerprint"], "inner")
        .withColumns(
            {
                "loaded": is_original,
                "rows_appended": when(is_original, col("record_count")).otherwise(0),
            }
        )
        .drop("record_count")
    )


def _with_line_numbers(lines_df: DataFrame, order_by: list[str]) -> DataFrame:
    numbered_df = apply_per_group(
        lines_df,
        _FILE_KEY,
        lambda df, group_ops: group_ops.running(
            df, order_by, earlier=sum_before(lit(1))
        ),
    )
    return numbered_df.select(*_FILE_KEY, (col("earlier") + 1).alias("line_no"), "line")


def _to_bronze(records_df: DataFrame, feed: Feed) -> DataFrame:
    return records_df.select(*feed.columns, col("landed_at").alias(BATCH_COLUMN))
