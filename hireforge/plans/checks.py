"""Data quality stage: run three checks on bronze and silver and record the results."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from hireforge.feeds import Feed
from hireforge.functions.times import warehouse_now
from hireforge.operators.combine import union_feed_reports
from hireforge.quality.parity import summarize_layers
from hireforge.sources.literals import create_literal_df
from hireforge.sources.tables import Table
from hireforge.warehouse import LAYERED_SCOPE_COLUMN, CHECK_RESULTS

# The name and scope of each check, as recorded in the results table.
DUPLICATES_CHECK = ("Duplicates of records in Silver", "All silver tables")
ROW_COUNTS_CHECK = (
    "Counts of records between Bronze and Silver",
    "All bronze and silver tables",
)
NULL_COUNTS_CHECK = (
    "Analyze if the transformation works in Silver",
    "All bronze and silver tables",
)

# Feed abbreviations for row count and null count metric names, in reporting order.
# Other feeds are reported afterwards under their full names.
_ABBREVIATIONS = {
    "jobs": ("job", "jobs"),
    "departments": ("dep", "department"),
    "hired_employees": ("hir", "hire"),
}


class CheckFailedError(RuntimeError):
    """Raised when a check fails and `raise_on_fail` is set."""


@dataclass(frozen=True)
class Verdict:
    """The outcome of one check and its supporting counts."""

    name_of_test: str
    tested_tables: str
    results: dict
    passed: bool


def run_checks(
    spark: SparkSession,
    bronze_tables: Mapping[Feed, str],
    silver_tables: Mapping[Feed, str],
    verdict_table: str,
    *,
    raise_on_fail: bool = False,
) -> list[Verdict]:
    """Check all feeds for duplicate silver keys, row count mismatches and null count mismatches.

    A single query scans each table once for all three checks. Results are appended to `verdict_table`. A
    failed check raises only if `raise_on_fail` is set, and only after the results are recorded.
    """

    def summarize_feed(feed: Feed) -> DataFrame:
        silver_df = Table(spark, silver_tables[feed]).read()
        return summarize_layers(
            Table(spark, bronze_tables[feed]).read(), silver_df, feed.keys
        )

    results = _evaluate_checks(
        {
            row.feed: row
            for row in union_feed_reports(silver_tables, summarize_feed).collect()
        }
    )

    now = time_of_test()
    rows = [
        (r.name_of_test, r.tested_tables, now, repr(r.results), repr(r.passed))
        for r in results
    ]
    append_check_results(
        Table(spark, verdict_table),
        create_literal_df(spark, rows, CHECK_RESULTS.schema),
    )

    failed_checks = [result.name_of_test for result in results if not result.passed]
    if failed_checks and raise_on_fail:
        raise CheckFailedError("; ".join(failed_checks))
    return results


def append_check_results(table: Table, results_df: DataFrame) -> None:
    """Append check results, using whichever of the two scope column names the table has."""
    is_layered = LAYERED_SCOPE_COLUMN in table.columns
    table.append(
        results_df.withColumnRenamed("tested_tables", LAYERED_SCOPE_COLUMN)
        if is_layered
        else results_df
    )


def time_of_test() -> str:
    """Return the current time in the results table's timestamp format."""
    return warehouse_now().isoformat(sep=" ", timespec="seconds")


def _evaluate_checks(summaries: Mapping[str, Row]) -> list[Verdict]:
    duplicate_counts, row_counts, null_counts = {}, {}, {}
    for feed in (name for name in {**_ABBREVIATIONS, **summaries} if name in summaries):
        summary = summaries[feed]
        abbrev, prefix = _ABBREVIATIONS.get(feed, (feed, feed))
        duplicate_counts[f"{abbrev}_count"] = summary.repeated_keys
        row_counts |= {
            f"brz_{abbrev}_count": summary.bronze_keys,
            f"sil_{abbrev}_count": summary.silver_rows,
        }
        null_counts |= {
            f"{prefix}_{name}": {"bronze": bronze, "silver": silver}
            for name, bronze, silver in summary.null_counts
        }
    return [
        Verdict(
            *DUPLICATES_CHECK, duplicate_counts, not any(duplicate_counts.values())
        ),
        Verdict(
            *ROW_COUNTS_CHECK,
            row_counts,
            all(
                summary.bronze_keys == summary.silver_rows
                for summary in summaries.values()
            ),
        ),
        Verdict(
            *NULL_COUNTS_CHECK,
            null_counts,
            all(pair["bronze"] == pair["silver"] for pair in null_counts.values()),
        ),
    ]
