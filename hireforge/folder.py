"""Read-only access to a directory of tables, for reports and job dry runs."""

from __future__ import annotations

import atexit
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hireforge.concurrency import run_for_each
from hireforge.feeds import BATCH_COLUMN, FEEDS, HIRES, Feed
from hireforge.sources.files import StoragePath
from hireforge.sources.scratch import ScratchFolder
from hireforge.sources.tables import TableSpec
from hireforge.sources.versions import get_current_version
from hireforge.warehouse import (
    BIGINT,
    TEXT,
    TIME,
    Warehouse,
    bronze_of,
    columns,
    silver_of,
)

HIRE_FILE_LINES = TableSpec(
    "hire_file_lines",
    columns(file_name=TEXT, landed_at=TIME, line_no=BIGINT, line=TEXT),
)
"""An extract of the hire files pending ingestion, with one row per line."""

HIRE_CORRECTIONS = TableSpec(
    "hire_corrections", HIRES.silver_schema.add(BATCH_COLUMN, TIME)
)
"""An extract of small correction batches pending merge, already cast to the silver types."""


class TableFolder:
    """A directory of tables, stored either as `<name>.parquet` extracts or in the warehouse root layout."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder

    def path(self, spec: TableSpec) -> str:
        """Return the path to the table's current data."""
        table_path = StoragePath.of(self.spark, f"{self._folder}/{spec.name}")
        if not table_path.exists():
            return f"{table_path}.parquet"
        return str(
            table_path if spec.partition_column else get_current_version(table_path)
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(self.path(spec))

    def bronze(self, feed: Feed) -> DataFrame:
        return self.read(bronze_of(feed))

    def silver(self, feed: Feed) -> DataFrame:
        return self.read(silver_of(feed))


class ScratchWarehouse:
    """A temporary warehouse in scratch storage, used to dry-run write jobs against a directory of source tables.

    Each table setup method registers a table or view and returns its name to pass to a job. The warehouse is
    dropped from the catalog at process exit, or earlier by calling `drop`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, feeds: tuple[Feed, ...] = FEEDS
    ) -> None:
        self.spark = spark
        self.source = TableFolder(spark, folder)
        self.warehouse = Warehouse(
            f"rehearsal_{uuid4().hex}", str(ScratchFolder(spark).folder), feeds
        )
        atexit.register(self.drop)

    def drop(self) -> None:
        """Drop the warehouse database and any other databases prefixed with its name."""
        if self.spark.sparkContext._jsc is not None:
            for (database,) in self.spark.sql(
                f"SHOW DATABASES LIKE '{self.warehouse.database}*'"
            ).collect():
                self.spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")

    def empty(self, spec: TableSpec) -> str:
        """Create an empty table for the job to populate."""
        return self.warehouse.create(self.spark, spec)

    def view(self, spec: TableSpec) -> str:
        """Create a temporary view over a source table that the job only reads."""
        name = f"{self.warehouse.database}_{spec.name}"
        self.source.read(spec).select("*").createOrReplaceTempView(name)
        return name

    def adopt(self, spec: TableSpec) -> str:
        """Create a table for the job to replace. It initially references the source data without copying it."""
        return self.warehouse.create(
            self.spark, spec, first_rows=self.source.path(spec)
        )

    def copy(self, spec: TableSpec) -> str:
        """Copy a source table that the job appends to or modifies in place."""
        name = self.empty(spec)
        df = self.source.read(spec)
        if spec.partition_column:
            df = df.hint("rebalance", spec.partition_column)
        df.write.insertInto(name)
        return name

    def copy_all(self, specs: Iterable[TableSpec]) -> list[str]:
        return run_for_each(self.spark, self.copy, specs)
