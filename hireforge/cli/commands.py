"""CLI command handlers. Each resolves the warehouse tables, runs one job and prints the result."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hireforge.feeds import HIRES, LOOKUPS, Feed, find_feed
from hireforge.folder import TableFolder
from hireforge.history import versions
from hireforge.plans import (
    buckets,
    erasure,
    full_run,
    gold,
    merge,
    repairs,
    retention,
    screening,
    setup,
    slices,
)
from hireforge.plans.audit import Step, audited
from hireforge.plans.checks import Verdict
from hireforge.plans.gated_merge import gated_merge
from hireforge.plans.ingest import ingest
from hireforge.quality import estimates
from hireforge.reports import REPORTS
from hireforge.sources.files import StoragePath
from hireforge.sources.tables import TableSpec
from hireforge.sources.versions import list_superseded_versions
from hireforge.streaming import bronze as bronze_streams
from hireforge.streaming import monitors
from hireforge.streaming.gold import (
    LIVE_HIRES_BY_QUARTER,
    counted_versions_spec,
    maintain_quarter_mart,
)
from hireforge.streaming.increments import StreamSource
from hireforge.streaming.silver import merge_increments, streamed_versions_spec
from hireforge.warehouse import (
    HIRES_BY_QUARTER,
    RUN_LOG,
    CHECK_RESULTS,
    Warehouse,
    bronze_of,
    quarantine_spec,
    silver_of,
)

_MAX_DISPLAY_ROWS = 100


def _logged(command: Callable[[Commands], None]) -> Callable[[Commands], None]:
    """Add a run log entry for a command whose job does not write its own, so that every table change is audited."""

    @wraps(command)
    def wrapper(commands: Commands) -> None:
        with audited(commands.spark, *commands.audit, Step.UPKEEP):
            command(commands)

    return wrapper


@dataclass(frozen=True)
class Commands:
    """CLI subcommands, one per public method. Each method's docstring is used as its help text."""

    spark: SparkSession
    warehouse: Warehouse
    args: Namespace

    def setup(self) -> None:
        """Create missing tables and truncate the check results table."""
        setup.set_up(self.spark, self.warehouse)

    def run(self) -> None:
        """Process every pending delivery from the landing area through to gold, exactly once."""
        _show_test_results(
            full_run.run_all_stages(
                self.spark, self.warehouse, self.args.landing, self.args.year
            )
        )

    def load(self) -> None:
        """Load each feed's latest bronze batch into silver and gold, then run the data quality checks."""
        _show_test_results(
            full_run.load_from_bronze(self.spark, self.warehouse, self.args.year)
        )

    @_logged
    def add_columns(self) -> None:
        """Add newly declared columns to a feed's bronze and silver tables."""
        setup.add_declared_columns(self.spark, self._feed, self._bronze, self._silver)

    def ingest(self) -> None:
        """Append CSV files to a feed's bronze table as one batch."""
        args, feeds = self.args, self.warehouse.feeds
        row_count = ingest(
            self.spark,
            args.path,
            args.feed,
            self._bronze,
            *self.audit,
            batch_time=args.batch,
            feeds=feeds,
        )
        print(f"Appended {row_count} rows")

    def ingest_sound(self) -> None:
        """Ingest the valid lines of a delivery and quarantine the malformed ones."""
        lines = screening.read_lines(self.spark, self.args.path)
        quarantine_table = self._own(screening.REJECTED_LINES)
        row_count = screening.ingest_valid_lines(
            lines, self._feed, self._bronze, quarantine_table, *self.audit
        )
        print(f"Appended {row_count} rows")

    def ingest_new(self) -> None:
        """Ingest files from a feed's landing directory, skipping any whose content has been seen before."""
        lines = screening.read_lines(self.spark, self.args.path)
        seen_files_table = self._own(screening.SEEN_FILES)
        row_count = screening.ingest_new_files(
            lines, self._feed, self._bronze, seen_files_table, *self.audit
        )
        print(f"Appended {row_count} rows")

    def merge(self) -> None:
        """Upsert a feed's latest bronze batch into silver."""
        job = merge.merge_since_last_success if self.args.catch_up else merge.merge
        print(
            job(
                self.spark,
                self._bronze,
                self._silver,
                self.args.feed,
                *self.audit,
                feeds=self.warehouse.feeds,
            )
        )

    def gated_merge(self) -> None:
        """Merge batches whose cast failure rate is within the threshold, and quarantine the rest."""
        task_name, log_table = self.audit
        report = gated_merge(
            self.spark,
            self._feed,
            bronze_table=self._bronze,
            silver_table=self._silver,
            quarantine_table=self._table(quarantine_spec(self._feed)),
            verdict_table=self.warehouse.name(CHECK_RESULTS),
            task_name=task_name,
            log_table=log_table,
            allowed_share=self.args.allowed_share,
        )
        _show(report)

    @_logged
    def bucket(self) -> None:
        """Bucket a feed's silver table by key to avoid shuffling it during merges."""
        print(
            f"Wrote {buckets.bucket_silver(self.spark, self._feed, self._silver, self.args.buckets)} rows"
        )

    @_logged
    def fill_slices(self) -> None:
        """Copy a feed's silver table into one that is partitioned by key."""
        print(
            f"Wrote {slices.fill_slices(self.spark, self._feed, self._silver, self._sliced)} rows"
        )

    def merge_slices(self) -> None:
        """Upsert a feed's latest bronze batch, rewriting only the affected partitions (slices)."""
        tables = (self._bronze, self._sliced)
        feeds = self.warehouse.feeds
        affected_partitions = slices.merge_into_slices(
            self.spark, *tables, self.args.feed, *self.audit, feeds=feeds
        )
        print(f"Rewrote {len(affected_partitions)} of {self.args.slices} slices")

    def rebuild(self) -> None:
        """Rebuild a feed's silver table from all of its bronze batches."""
        tables = (self._bronze, self._silver)
        feeds = self.warehouse.feeds
        print(
            f"Wrote {merge.rebuild_silver(self.spark, *tables, self.args.feed, *self.audit, feeds=feeds)} rows"
        )

    @_logged
    def collapse(self) -> None:
        """Deduplicate a feed's silver table by key and save the removed rows to a separate table."""
        duplicates_table = self._table(repairs.removed_duplicates_spec(self._feed))
        print(
            f"Collapsed {repairs.collapse_repeated_keys(self.spark, self._feed, self._silver, duplicates_table)} keys"
        )

    @_logged
    def restore_lookups(self) -> None:
        """Restore from bronze any departments and jobs that are referenced by hires but missing from silver."""
        for feed in LOOKUPS:
            tables = (
                self.warehouse.bronze(feed.name),
                self.warehouse.silver(feed.name),
                self._star.hires,
            )
            _show(repairs.restore_lookup_entries(self.spark, feed, *tables))

    @_logged
    def withdraw(self) -> None:
        """Quarantine a bad batch and roll back its changes in silver."""
        tables = self._bronze, self._silver, self._table(quarantine_spec(self._feed))
        print(
            f"Withdrew {repairs.withdraw_batch(self.spark, self._feed, self.args.batch, *tables)} rows"
        )

    @_logged
    def purge(self) -> None:
        """Remove old bronze rows that a later batch has superseded."""
        _show(
            retention.purge_superseded(
                self.spark, self._feed, self._bronze, timedelta(days=self.args.days)
            )
        )

    def erase_names(self) -> None:
        """Erase the names of employees last hired before a cutoff date from bronze and silver."""
        tables = self.warehouse.bronze(HIRES.name), self._star.hires
        result = erasure.erase_names(self.spark, self.args.before, *tables, *self.audit)
        print(f"Erased {result.names_erased} names")
        for path in result.leftovers:
            print(f"May still hold names, delete it by hand: {path}")

    @_logged
    def history(self) -> None:
        """Write a feed's history table with the validity period of each record version."""
        table = self._table(versions.get_history_spec(self._feed))
        print(
            f"Wrote {versions.write_version_history(self.spark, self._feed, self._bronze, table)} rows"
        )

    def gold(self) -> None:
        """Rebuild both gold marts."""
        print(
            f"Wrote {full_run.load_warehouse_gold(self.spark, self.warehouse, self.args.year)} rows"
        )

    def refresh(self) -> None:
        """Merge the latest batch of hires and incrementally refresh the quarterly mart."""
        tables = (
            self.warehouse.bronze(HIRES.name),
            self._star,
            self.warehouse.name(HIRES_BY_QUARTER),
        )
        audit = f"merge_{HIRES.name}", self.warehouse.name(RUN_LOG)
        _show(
            gold.merge_and_refresh_quarter_mart(
                self.spark, *tables, *audit, year=self.args.year
            )
        )

    @_logged
    def backfill(self) -> None:
        """Reload some or all years of the quarter mart that is partitioned by year."""
        table = self._table(gold.HIRES_BY_YEAR)
        print(
            f"Wrote {gold.load_quarter_mart_years(self.spark, self._star, table, self.args.years or None)} rows"
        )

    @_logged
    def export(self) -> None:
        """Overwrite the drill-down export of all hires."""
        print(
            f"Wrote {gold.export_hire_details(self.spark, self._star, self._table(gold.HIRE_DETAILS))} rows"
        )

    def check(self) -> None:
        """Run reconciliation checks between bronze and silver and record the results."""
        _show_test_results(
            full_run.run_logged_checks(self.spark, self.warehouse, self.args.strict)
        )

    @_logged
    def key_growth(self) -> None:
        """Build id sketches for new hire batches and estimate the cumulative distinct employee count per batch."""
        table = self._table(estimates.BATCH_SKETCHES)
        estimates.update_batch_sketches(
            self.spark, self.warehouse.bronze(HIRES.name), table
        )
        _show(estimates.key_growth(self.spark.table(table)))

    def stream_ingest(self) -> StreamingQuery:
        """Stream files from a feed's landing directory into bronze as they arrive."""
        table = self._table(bronze_streams.streaming_bronze_spec(self._feed))
        source = self._following(self.args.path)
        return bronze_streams.ingest_landing_files(
            self.spark, source, self._feed, table, *self.audit
        )

    def stream_merge(self) -> StreamingQuery:
        """Stream upserts from a feed's bronze table into silver."""
        source = self._following_table(bronze_of(self._feed))
        silver_table = self._sliced if self.args.slices else self._silver
        state_table = self._table(
            streamed_versions_spec(
                self.spark, self._feed, silver_table, self.args.state_slices
            )
        )
        return merge_increments(
            self.spark, source, self._feed, silver_table, state_table, *self.audit
        )

    def stream_distinct(self) -> StreamingQuery:
        """Stream a feed's bronze records into a deduplicated table."""
        source = self._following_table(bronze_of(self._feed))
        table = self._table(bronze_streams.distinct_records_spec(self._feed))
        return bronze_streams.append_distinct_records(
            self.spark, source, self._feed, table
        )

    def stream_mart(self) -> StreamingQuery:
        """Maintain a live quarterly mart from the bronze hires."""
        source = self._following_table(bronze_of(HIRES))
        specs = LIVE_HIRES_BY_QUARTER, counted_versions_spec(self.args.state_slices)
        return maintain_quarter_mart(
            self.spark, source, *self._lookups, *map(self._table, specs), self.args.year
        )

    def stream_faults(self) -> StreamingQuery:
        """Maintain daily counts of invalid bronze hire records."""
        source = self._following_table(bronze_of(HIRES))
        table = self._table(monitors.DAILY_FAULTS)
        return monitors.count_daily_faults(self.spark, source, *self._lookups, table)

    def stream_alerts(self) -> StreamingQuery:
        """Monitor the run log and record one alert per burst of failures."""
        tables = map(self._table, (monitors.FAILURE_BURSTS, monitors.FAILURE_ALERTS))
        return monitors.alert_on_failure_bursts(
            self.spark, self._following_table(RUN_LOG), *tables
        )

    def report(self) -> None:
        """Run a report or dry-run a job without modifying any tables."""
        result = REPORTS[self.args.name](self.spark, self.warehouse.root)
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            _show(result)

    def superseded(self) -> None:
        """List superseded table versions that are no longer needed."""
        root = StoragePath.of(self.spark, self.warehouse.root)
        for table in root.names():
            for version in list_superseded_versions(root / table):
                print(version)

    @property
    def _feed(self) -> Feed:
        return find_feed(self.args.feed, self.warehouse.feeds)

    @property
    def _bronze(self) -> str:
        return self.args.bronze_table or self.warehouse.bronze(self.args.feed)

    @property
    def _silver(self) -> str:
        return self.args.silver_table or self.warehouse.silver(self.args.feed)

    @property
    def _sliced(self) -> str:
        return self._table(slices.sliced_spec(silver_of(self._feed), self.args.slices))

    @property
    def audit(self) -> tuple[str, str]:
        """The task name and log table used for audit logging."""
        default_name = "_".join(
            filter(None, (self.args.command.__name__, self.args.feed))
        )
        return (
            self.args.task_name or default_name,
            self.args.log_table or self.warehouse.name(RUN_LOG),
        )

    @property
    def _star(self) -> gold.SilverTables:
        return gold.SilverTables.of(self.warehouse)

    @property
    def _lookups(self) -> list[DataFrame]:
        return [self.spark.table(self.warehouse.silver(feed.name)) for feed in LOOKUPS]

    def _table(self, spec: TableSpec) -> str:
        return self.warehouse.create(self.spark, spec)

    def _own(self, spec: TableSpec) -> str:
        """Create the feed-specific table for `spec` if needed and return its name."""
        return self._table(TableSpec(f"{spec.name}_{self._feed.name}", spec.schema))

    def _following(self, path: str) -> StreamSource:
        return StreamSource(
            path, self.args.checkpoint, self.args.every, self.args.max_files
        )

    def _following_table(self, spec: TableSpec) -> StreamSource:
        return self._following(
            self.args.source or TableFolder(self.spark, self.warehouse.root).path(spec)
        )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _show_test_results(check_results: Sequence[Verdict]) -> None:
    for check in check_results:
        print("passed" if check.passed else "FAILED", check.name_of_test, check.results)
