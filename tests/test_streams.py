"""Streaming tests covering late-arriving data and micro-batch replay. All test data is synthetic."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from hireforge.feeds import HIRES, LOOKUPS
from hireforge.folder import TableFolder
from hireforge.operators.sizes import BROADCAST_BYTES_CONF
from hireforge.plans import repairs
from hireforge.plans.buckets import bucket_silver
from hireforge.plans.slices import fill_slices, sliced_spec
from hireforge.sources.tables import Table
from hireforge.streaming import bronze, gold, monitors
from hireforge.streaming.increments import StreamSource
from hireforge.streaming.silver import merge_increments, streamed_versions_spec
from hireforge.warehouse import RUN_LOG, bronze_of, silver_of
from tests.support.frames import (
    FEBRUARY,
    JANUARY,
    MARCH,
    to_multiset,
    append_rows,
    settings,
    read_table_rows,
)
from tests.support.jobs import list_data_files, failing_at, count_shuffled_rows


@pytest.fixture
def following(spark, warehouse, tmp_path):
    return lambda spec: StreamSource(
        TableFolder(spark, warehouse.root).path(spec), str(tmp_path / "checkpoint")
    )


@pytest.fixture
def lookups(spark, warehouse, hires):
    hires.add_lookups()
    return [spark.table(warehouse.silver(feed.name)) for feed in LOOKUPS]


def run_with_replay(start_query):
    """Fail a query after it writes a micro-batch but before the checkpoint commit, then restart it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up fault")

        return original_foreach_batch(writer, process_then_fail)

    with patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
        with pytest.raises(StreamingQueryException, match="made-up fault"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_each_landing_file_is_ingested_exactly_once(
    spark, warehouse, hires, landing, tmp_path
):
    table = warehouse.create(spark, bronze.streaming_bronze_spec(HIRES))
    source = StreamSource(landing.of(), str(tmp_path / "checkpoint"))
    for landed_at, file_name in ((FEBRUARY, "first.csv"), (JANUARY, "resent.csv")):
        landing.land(landed_at, "1,Ana", name=file_name)
        run_with_replay(
            lambda: bronze.ingest_landing_files(
                spark, source, HIRES, table, "ingest", hires.log
            )
        )
    assert read_table_rows(
        spark, table, "id", "file_name", "process_date"
    ) == to_multiset([("1", "first.csv", FEBRUARY), ("1", "resent.csv", JANUARY)])
    assert set(hires.runs()) == {("ingest", "Success", 1, 1)}


@pytest.fixture
def merging(spark, warehouse, hires, following):
    source = following(bronze_of(HIRES))

    def make_query_starter(silver_table):
        versions_table = warehouse.create(
            spark, streamed_versions_spec(spark, HIRES, silver_table)
        )
        return partial(
            merge_increments,
            spark,
            source,
            HIRES,
            silver_table,
            versions_table,
            "merge",
            hires.log,
        )

    return make_query_starter


@pytest.mark.parametrize("layout", ["plain", "bucketed", "sliced"])
def test_late_rows_never_overwrite_newer_ones(spark, warehouse, hires, merging, layout):
    silver_table = hires.silver
    hires.add_silver((1, "Zoe"), (1, "Zoe"), (9, "Cy"), (None, "a"))
    if layout == "bucketed":
        bucket_silver(spark, HIRES, silver_table, 4)
    if layout == "sliced":
        silver_table = warehouse.create(spark, sliced_spec(silver_of(HIRES), 16))
        fill_slices(spark, HIRES, hires.silver, silver_table)

    hires.add_batch(FEBRUARY, ("1", "Ana"), ("2", "Bo"), (None, "a"))
    run_with_replay(merging(silver_table))
    hires.add_batch(JANUARY, ("1", "Late"), (None, "other batch"))
    hires.add_batch(FEBRUARY, ("2", "Di"), (None, "b"))
    hires.add_batch(MARCH, (None, "b"))
    run_with_replay(merging(silver_table))
    assert read_table_rows(spark, silver_table, "id", "name") == to_multiset(
        [
            (1, "Ana"),
            (1, "Ana"),
            (2, "Di"),
            (9, "Cy"),
            (None, "a"),
            (None, "b"),
            (None, "b"),
            (None, "other batch"),
        ]
    )


def test_streaming_merge_preserves_silver_schema_and_skips_noop_writes(
    spark, warehouse, hires, merging
):
    hires.add_silver((1, "Zoe"), (1, "Zoe"))
    hires.add_batch(FEBRUARY, ("1", "Ana"))
    merging(hires.silver)().awaitTermination()
    files_before = list_data_files(spark, hires.silver)
    hires.add_batch(JANUARY, ("1", "Late"))
    hires.add_batch(MARCH, ("1", "Ana"))
    merging(hires.silver)().awaitTermination()
    assert list_data_files(spark, hires.silver) == files_before

    duplicates_table = warehouse.create(spark, repairs.removed_duplicates_spec(HIRES))
    assert (
        repairs.collapse_repeated_keys(spark, HIRES, hires.silver, duplicates_table)
        == 1
    )
    assert read_table_rows(spark, hires.silver) == to_multiset(
        [(1, "Ana", None, None, None)]
    )


def test_micro_batch_above_broadcast_threshold_shuffles_versions_and_silver_once(
    spark, hires, merging
):
    hire_ids = range(1000)
    hires.add_batch(JANUARY, *((str(key), "old") for key in hire_ids))
    with settings(spark, {BROADCAST_BYTES_CONF: "8000"}), patch(
        "hireforge.streaming.silver._PROBED_ROWS", 20, create=True
    ):
        merging(hires.silver)().awaitTermination()
        hires.add_batch(FEBRUARY, *((str(key), "new") for key in hire_ids))
        shuffled_row_count = count_shuffled_rows(
            spark, lambda: merging(hires.silver)().awaitTermination()
        )
    assert hires.names() == to_multiset((key, "new") for key in hire_ids)
    # Expected shuffles: the micro-batch three times, plus the versions table, silver and silver's keys once each.
    assert shuffled_row_count < 6.5 * len(hire_ids)


def test_merge_above_broadcast_threshold_recovers_from_failure_and_writes_only_changes(
    spark, warehouse, hires, merging
):
    versions_table = warehouse.create(
        spark, streamed_versions_spec(spark, HIRES, hires.silver)
    )
    hires.add_silver((1, "Ana"), (1, "Zoe"), (2, "Bo"), (2, "Bo"), (5000, "Cy"))
    hires.add_batch(FEBRUARY, ("1", "Ana"), ("2", "Bo"), ("5000", None), (None, "a"))
    with settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        merging(hires.silver)().awaitTermination()
        silver_files = list_data_files(spark, hires.silver)
        version_files = list_data_files(spark, versions_table)
        hires.add_batch(JANUARY, ("1", "Late"))
        merging(hires.silver)().awaitTermination()
        assert list_data_files(spark, versions_table) == version_files

        hires.add_batch(JANUARY, ("5000", "Late"))
        hires.add_batch(MARCH, ("2", "Bo"))
        with failing_at(
            Table, "replace_partitions", OSError("made-up fault")
        ), pytest.raises(StreamingQueryException):
            merging(hires.silver)().awaitTermination()
        merging(hires.silver)().awaitTermination()
    assert (
        len(version_files),
        len(version_files & list_data_files(spark, versions_table)),
    ) == (3, 2)
    assert list_data_files(spark, hires.silver) == silver_files
    assert hires.names() == to_multiset(
        [(1, "Ana"), (1, "Ana"), (2, "Bo"), (2, "Bo"), (5000, None), (None, "a")]
    )
    expected_runs = [
        ("Success", 4, 4),
        ("Success", 1, 0),
        ("ERROR", 2, 0),
        ("Success", 2, 0),
    ]
    assert hires.runs() == to_multiset(("merge", *run) for run in expected_runs)


def test_correction_retracts_counts_of_previous_version(
    spark, warehouse, hires, following, lookups
):
    source = following(bronze_of(HIRES))
    mart, state_table = (
        warehouse.create(spark, spec)
        for spec in (gold.LIVE_HIRES_BY_QUARTER, gold.counted_versions_spec())
    )
    hires.add_batch(
        FEBRUARY, ("1", "Ana", "2021-01", "1", "1"), ("2", "Bo", "2021-04", "2", "2")
    )
    run_with_replay(
        lambda: gold.maintain_quarter_mart(spark, source, *lookups, mart, state_table)
    )
    assert read_table_rows(spark, mart) == to_multiset(
        [("Sales", "Clerk", 1, 0, 0, 0), ("Legal", "Analyst", 0, 1, 0, 0)]
    )

    hires.add_batch(MARCH, ("1", "Ana", "2021-12", "2", "2"))
    hires.add_batch(JANUARY, ("2", "Late", "2021-07", "1", "1"))
    with failing_at(Table, "replace", OSError("made-up fault")), pytest.raises(
        StreamingQueryException
    ):
        gold.maintain_quarter_mart(
            spark, source, *lookups, mart, state_table
        ).awaitTermination()
    run_with_replay(
        lambda: gold.maintain_quarter_mart(spark, source, *lookups, mart, state_table)
    )
    assert read_table_rows(spark, mart) == to_multiset(
        [("Legal", "Analyst", 0, 1, 0, 1)]
    )
    assert read_table_rows(spark, state_table, "id") == to_multiset([(1,), (2,)])


def test_records_are_deduplicated_across_restarts(spark, warehouse, hires, following):
    source = following(bronze_of(HIRES))
    table = warehouse.create(spark, bronze.distinct_records_spec(HIRES))
    for batch_time, raw_id in ((JANUARY, "1"), (FEBRUARY, "01")):
        hires.add_batch(batch_time, ("1", "Ana"), (raw_id, "Ana"), (None, None))
        run_with_replay(
            lambda: bronze.append_distinct_records(spark, source, HIRES, table)
        )
    assert read_table_rows(spark, table, "id", "process_date") == to_multiset(
        [("1", JANUARY), (None, JANUARY), ("01", FEBRUARY)]
    )


def test_running_query_counts_batches_arriving_after_start(
    spark, warehouse, hires, lookups, tmp_path
):
    bronze_path = TableFolder(spark, warehouse.root).path(bronze_of(HIRES))
    source = StreamSource(
        bronze_path, str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    table = warehouse.create(spark, monitors.DAILY_FAULTS)
    query = monitors.count_daily_faults(spark, source, *lookups, table)
    try:
        hires.add_batch(
            JANUARY, ("1", "Ana", "2021", "1", "1"), ("n/a", "Bo", "pending", "9", "1")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    hires.add_batch(JANUARY + timedelta(hours=23), ("3", "Cy", "2021", "1", None))
    available_now_source = StreamSource(bronze_path, source.checkpoint)
    run_with_replay(
        lambda: monitors.count_daily_faults(
            spark, available_now_source, *lookups, table
        )
    )
    assert read_table_rows(spark, table) == to_multiset(
        [(JANUARY.date(), 3, 1, 1, 1, 1, 1)]
    )


def test_late_failure_merges_two_bursts_into_one_alert(
    spark, warehouse, hires, following
):
    def at_minute(minutes):
        return JANUARY + timedelta(minutes=minutes)

    source = following(RUN_LOG)
    bursts_table, alerts_table = (
        warehouse.create(spark, spec)
        for spec in (monitors.FAILURE_BURSTS, monitors.FAILURE_ALERTS)
    )
    for failure_minutes, expected in (
        ([0, 0, 10, 70], []),
        ([10, 40, 101], [("task", at_minute(0), at_minute(70), 4)]),
    ):
        append_rows(
            spark,
            hires.log,
            [
                ("task", "ERROR", "made up", JANUARY, at_minute(minutes), 0, 0)
                for minutes in failure_minutes
            ],
        )
        run_with_replay(
            lambda: monitors.alert_on_failure_bursts(
                spark, source, bursts_table, alerts_table
            )
        )
        assert read_table_rows(spark, alerts_table) == to_multiset(expected)
