"""CLI argument parsing and command dispatch."""

from __future__ import annotations

import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from hireforge.cli.commands import Commands
from hireforge.feeds import FEEDS, feeds_from_json
from hireforge.functions.times import to_warehouse_time
from hireforge.marts.quarters import REPORT_YEAR
from hireforge.plans.checks import CheckFailedError
from hireforge.plans.gated_merge import MAX_INVALID_RATIO
from hireforge.plans.retention import RETENTION
from hireforge.plans.setup import create_tables
from hireforge.reports import REPORTS
from hireforge.session import build_session
from hireforge.sources.files import StoragePath
from hireforge.streaming.current import DEFAULT_SLICES
from hireforge.warehouse import LayeredWarehouse, Warehouse

# These commands read the warehouse directories directly. An in-memory catalog keeps dry-run tables out of the metastore.
_READ_ONLY_COMMANDS = (Commands.report, Commands.superseded)
_READ_ONLY_SETTINGS = {"spark.sql.catalogImplementation": "in-memory"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    is_write_command = args.command not in _READ_ONLY_COMMANDS
    spark = SparkSession.getActiveSession() or build_session(
        {} if is_write_command else _READ_ONLY_SETTINGS
    )
    custom_feeds = feeds_from_json(args.feeds.read_text()) if args.feeds else ()
    feeds = tuple({feed.name: feed for feed in (*FEEDS, *custom_feeds)}.values())
    warehouse_cls = LayeredWarehouse if args.layers_in else Warehouse
    warehouse = warehouse_cls(
        args.layers_in or args.database, str(StoragePath.of(spark, args.root)), feeds
    )
    if is_write_command:
        create_tables(spark, warehouse)
    try:
        streaming_query = args.command(Commands(spark, warehouse, args))
    except CheckFailedError as error:
        print(f"Failed checks: {error}", file=sys.stderr)
        return 1
    if streaming_query is not None:
        streaming_query.awaitTermination()
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per public method of `Commands`."""
    parser = ArgumentParser(
        prog="hireforge",
        description="A bronze, silver and gold warehouse for hiring feeds.",
    )
    parser.add_argument(
        "--root",
        required=True,
        help="the folder on shared storage that holds the tables",
    )
    parser.add_argument(
        "--database",
        default="hiring",
        help="their database in the catalog (default: %(default)s)",
    )
    parser.add_argument(
        "--layers-in",
        metavar="CATALOG[.PREFIX]",
        help="use one schema per layer there instead",
    )
    parser.add_argument(
        "--feeds",
        type=Path,
        help="a JSON file that declares further feeds, or changes known ones",
    )
    parser.set_defaults(feed=None, task_name=None, log_table=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _get_command_options().items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparsers.add_parser(
            name, help=help_text, description=help_text, parents=options
        ).set_defaults(command=command)
    return parser


def _get_command_options() -> dict[Callable, list[ArgumentParser]]:
    feed = _build_option(
        "feed", type=str.lower, help="the feed's name, such as hired_employees"
    )
    feed_path = _build_option("path", help="the feed's folder in the landing area")
    year = _build_option(
        "--year",
        type=int,
        default=REPORT_YEAR,
        help="the report year (default: %(default)s)",
    )
    bronze = _build_option(
        "--bronze-table", help="instead of the feed's own bronze table"
    )
    silver = _build_option(
        "--silver-table", help="instead of the feed's own silver table"
    )
    slices = _build_option("slices", type=int, help="the number of slices")
    state_slices = _build_option(
        "--state-slices",
        type=int,
        default=DEFAULT_SLICES,
        help="of the stream's table; keep it fixed",
    )
    audit = [
        _build_option(
            "--task-name", help="the run's name in the log (default: <command>_<feed>)"
        ),
        _build_option("--log-table", help="instead of the warehouse's run log"),
    ]
    stream = [
        _build_option(
            "--checkpoint",
            required=True,
            help="the folder on shared storage where the stream keeps its place",
        ),
        _build_option(
            "--every",
            help="keep running at this interval, such as '10 minutes', instead of ending when idle",
        ),
        _build_option("--max-files", type=int, help="the most files in one increment"),
    ]
    table_stream = [
        *stream,
        _build_option(
            "--source", help="the folder to follow instead of the warehouse's own table"
        ),
    ]
    return {
        Commands.setup: [],
        Commands.run: [_build_option("landing", help="the landing area"), year],
        Commands.load: [year],
        Commands.add_columns: [feed, bronze, silver],
        Commands.ingest: [
            feed,
            _build_option("path", help="a file, folder or glob"),
            _build_option(
                "--batch", type=_moment, help="the batch's process_date (default: now)"
            ),
            bronze,
            *audit,
        ],
        Commands.ingest_sound: [
            feed,
            _build_option("path", help="a delivery's folder in the landing area"),
            bronze,
            *audit,
        ],
        Commands.ingest_new: [feed, feed_path, bronze, *audit],
        Commands.merge: [
            feed,
            _build_option(
                "--catch-up",
                action="store_true",
                help="take all batches since the task's last success",
            ),
            bronze,
            silver,
            *audit,
        ],
        Commands.gated_merge: [
            feed,
            _build_option(
                "--allowed-share",
                type=float,
                default=MAX_INVALID_RATIO,
                help="the share of damaged rows",
            ),
            bronze,
            silver,
            *audit,
        ],
        Commands.bucket: [
            feed,
            _build_option("buckets", type=int, help="the number of buckets"),
            silver,
        ],
        Commands.fill_slices: [feed, slices, silver],
        Commands.merge_slices: [feed, slices, bronze, *audit],
        Commands.rebuild: [feed, bronze, silver, *audit],
        Commands.collapse: [feed, silver],
        Commands.restore_lookups: [],
        Commands.withdraw: [
            feed,
            _build_option("batch", type=_moment, help="its process_date"),
            bronze,
            silver,
        ],
        Commands.purge: [
            feed,
            _build_option(
                "--days",
                type=int,
                default=RETENTION.days,
                help="how long batches stay whole",
            ),
            bronze,
        ],
        Commands.erase_names: [
            _build_option(
                "before",
                type=date.fromisoformat,
                help="the first hire date that is kept",
            )
        ],
        Commands.history: [feed, bronze],
        Commands.gold: [year],
        Commands.refresh: [year],
        Commands.backfill: [
            _build_option(
                "years", type=int, nargs="*", help="the years to reload (default: all)"
            )
        ],
        Commands.export: [],
        Commands.check: [
            _build_option(
                "--strict",
                action="store_true",
                help="exit with status 1 if a check fails",
            )
        ],
        Commands.key_growth: [],
        Commands.stream_ingest: [feed, feed_path, *stream, *audit],
        Commands.stream_merge: [
            feed,
            *table_stream,
            silver,
            _build_option(
                "--slices",
                type=int,
                help="keep the feed's table of that many slices current instead",
            ),
            state_slices,
            *audit,
        ],
        Commands.stream_distinct: [feed, *table_stream],
        Commands.stream_mart: [*table_stream, state_slices, year],
        Commands.stream_faults: table_stream,
        Commands.stream_alerts: table_stream,
        Commands.report: [
            _build_option(
                "name",
                choices=sorted(REPORTS),
                metavar="name",
                help="one of: %(choices)s",
            ),
            _build_option(
                "--output", help="a new folder for the whole result, as Parquet"
            ),
        ],
        Commands.superseded: [],
    }


def _build_option(*names: str, **kwargs: object) -> ArgumentParser:
    """Wrap a single argument in a parent parser so that subcommands can share it."""
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument(*names, **kwargs)
    return parent_parser


def _moment(text: str) -> datetime:
    return to_warehouse_time(datetime.fromisoformat(text))
