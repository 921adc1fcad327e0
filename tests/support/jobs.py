"""Job test helpers for writing landing files, seeding tables and injecting failures. All personal data is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter, SparkSession

from hireforge.feeds import DEPARTMENTS, HIRES, JOBS
from hireforge.plans.merge import MergeCounts, merge
from hireforge.sources.tables import Table
from hireforge.warehouse import RUN_LOG, Warehouse
from tests.support.frames import append_rows, read_table_rows


class SimulatedProcessKill(BaseException):
    """Simulates a process kill. It is not an `Exception` subclass, so it bypasses cleanup and run logging."""


@contextmanager
def failing_at(
    target: object,
    method_name: str,
    error: BaseException,
    when: Callable[..., bool] = lambda *args: True,
) -> Iterator[None]:
    """Patch a method to raise `error` instead of running whenever its positional arguments satisfy `when`."""
    original_method = getattr(target, method_name)

    def wrapper(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise error
        return original_method(*args, **kwargs)

    with patch.object(target, method_name, wrapper):
        yield


@contextmanager
def killed_at(
    target: object, method_name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Simulate a process kill just before a method call that satisfies `when`, and assert that it occurs."""
    with failing_at(target, method_name, SimulatedProcessKill(), when), pytest.raises(
        SimulatedProcessKill
    ):
        yield


@contextmanager
def killed_in_overwrite(table_name: str) -> Iterator[None]:
    """Simulate and expect a process kill mid-overwrite, after old rows are deleted but before new ones are written."""
    original_insert_into = DataFrameWriter.insertInto

    def interrupt_overwrite(
        writer: DataFrameWriter, name: str, overwrite: bool | None = None
    ) -> None:
        if name != table_name or not overwrite:
            return original_insert_into(writer, name, overwrite)
        table = Table(writer._spark, name)
        if table.partition_column:
            table.drop_partitions(
                row[table.partition_column] for row in writer._df.collect()
            )
        else:
            original_insert_into(writer._df.limit(0).write, name, True)
        raise SimulatedProcessKill

    with patch.object(
        DataFrameWriter, "insertInto", interrupt_overwrite
    ), pytest.raises(SimulatedProcessKill):
        yield


@dataclass(frozen=True)
class Landing:
    """A landing zone on the local filesystem."""

    folder: Path

    def __str__(self) -> str:
        return str(self.folder)

    def of(self, feed: str = HIRES.name) -> str:
        return str(self.folder / f"feed={feed}")

    def land(
        self,
        landed_at: datetime,
        *lines: str,
        feed: str = HIRES.name,
        name: str = "Hires.csv",
    ) -> str:
        """Write a file to the landing zone and return its path."""
        path = Path(self.of(feed)) / f"landed_at={landed_at:%Y%m%dT%H%M%S}" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return str(path)


class HireTables:
    """The bronze, silver and run log tables for the hires feed, with helpers to seed and read them."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse) -> None:
        self._spark = spark
        self._warehouse = warehouse
        self.bronze = warehouse.bronze(HIRES.name)
        self.silver = warehouse.silver(HIRES.name)
        self.log = warehouse.name(RUN_LOG)

    def add_batch(self, batch_time: datetime, *records: tuple) -> None:
        """Append a batch to bronze, padding omitted trailing fields with nulls."""
        append_rows(
            self._spark,
            self.bronze,
            [(*_pad_record(record), batch_time) for record in records],
        )

    def add_silver(self, *records: tuple) -> None:
        append_rows(self._spark, self.silver, map(_pad_record, records))

    def add_lookups(self) -> None:
        append_rows(
            self._spark,
            self._warehouse.silver(DEPARTMENTS.name),
            [(1, "Sales"), (2, "Legal")],
        )
        append_rows(
            self._spark,
            self._warehouse.silver(JOBS.name),
            [(1, "Clerk"), (2, "Analyst")],
        )

    def merge(
        self, job: Callable[..., MergeCounts] = merge, **kwargs: object
    ) -> MergeCounts:
        return job(
            self._spark,
            self.bronze,
            self.silver,
            HIRES.name,
            "merge",
            self.log,
            **kwargs,
        )

    def names(self) -> Counter:
        """Return the (id, name) pairs in silver."""
        return read_table_rows(self._spark, self.silver, "id", "name")

    def runs(self) -> Counter:
        """Return (task_name, status, source_count, target_count) for each logged run."""
        return read_table_rows(
            self._spark, self.log, "task_name", "status", "source_count", "target_count"
        )


def list_data_files(
    spark: SparkSession, table_name: str, path_filter: str = ""
) -> set[str]:
    """Return the table's data file paths, optionally only those containing `path_filter`."""
    spark.catalog.refreshTable(table_name)
    return {
        row[0]
        for row in spark.table(table_name).select("_metadata.file_path").collect()
        if path_filter in row[0]
    }


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the Spark metrics for each stage it executed."""
    scala_context = spark.sparkContext._jsc.sc()

    def probe_stage_id() -> int:
        probe_rdd = spark.sparkContext.parallelize([0], 1).map(
            lambda _: TaskContext.get().stageId()
        )
        return probe_rdd.collect()[0]

    baseline_stage_id = probe_stage_id()
    action()
    stage_ids = range(baseline_stage_id + 1, probe_stage_id())
    scala_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    return [
        scala_context.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def _pad_record(record: tuple) -> tuple:
    return record + (None,) * (len(HIRES.columns) - len(record))
