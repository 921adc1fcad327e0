"""Warehouse table definitions, catalog names and storage locations."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hireforge.feeds import BATCH_COLUMN, FEEDS, Feed
from hireforge.sources.tables import AUDIT_TIME_COLUMNS, Table, TableSpec

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def bronze_of(feed: Feed) -> TableSpec:
    """Return the bronze table spec: the feed's full raw history as strings, partitioned by batch."""
    return TableSpec(f"bronze_{feed.name}", feed.bronze_schema, BATCH_COLUMN)


def silver_of(feed: Feed) -> TableSpec:
    """Return the silver table spec: the feed's current records with typed columns."""
    return TableSpec(f"silver_{feed.name}", feed.silver_schema)


def quarantine_spec(feed: Feed) -> TableSpec:
    """Return the quarantine table spec: whole rejected or rolled-back batches, in the bronze schema."""
    return TableSpec(f"quarantine_{feed.name}", feed.bronze_schema, BATCH_COLUMN)


HIRES_BY_QUARTER = TableSpec(
    "gold_employees_hired_by_quarter",
    columns(department=TEXT, jobs=TEXT, Q1=BIGINT, Q2=BIGINT, Q3=BIGINT, Q4=BIGINT),
)
DEPARTMENTS_ABOVE_MEAN = TableSpec(
    "gold_departments_hired_above_mean",
    columns(id=BIGINT, department=TEXT, hired=BIGINT),
)
RUN_LOG = TableSpec(
    "run_log",
    columns(
        task_name=TEXT,
        status=TEXT,
        error_msg=TEXT,
        start_date=TIME,
        end_date=TIME,
        source_count=BIGINT,
        target_count=BIGINT,
    ),
)
CHECK_RESULTS = TableSpec(
    "qc_results",
    columns(
        name_of_test=TEXT,
        tested_tables=TEXT,
        time_of_test=TEXT,
        results=TEXT,
        conclusion=TEXT,
    ),
)

# Names used in a layered warehouse for the two audit tables and the check results' `tested_tables` column.
_LAYERED_TABLE_NAMES = {
    RUN_LOG.name: "gold_log_table",
    CHECK_RESULTS.name: "gold_qc_table",
}
LAYERED_SCOPE_COLUMN = "tables"
LAYERS = ("bronze", "silver", "gold")


def core_table_specs(feeds: Iterable[Feed] = FEEDS) -> list[TableSpec]:
    """Return specs for each feed's bronze and silver tables, both gold marts, the run log and the check results."""
    feed_specs = [
        build_spec(feed) for feed in feeds for build_spec in (bronze_of, silver_of)
    ]
    return [
        *feed_specs,
        HIRES_BY_QUARTER,
        DEPARTMENTS_ABOVE_MEAN,
        RUN_LOG,
        CHECK_RESULTS,
    ]


@dataclass(frozen=True)
class Warehouse:
    """A catalog database, such as `hiring` or `spark_catalog.hiring`, with one directory per table under `root`."""

    database: str
    root: str
    feeds: tuple[Feed, ...] = FEEDS

    def name(self, spec: TableSpec) -> str:
        """Return the table's qualified name."""
        return self._qualified(spec.name)

    def bronze(self, feed_name: str) -> str:
        return self._qualified(f"bronze_{feed_name}")

    def silver(self, feed_name: str) -> str:
        return self._qualified(f"silver_{feed_name}")

    def create(
        self, spark: SparkSession, spec: TableSpec, first_rows: str | None = None
    ) -> str:
        """Create the table if it does not exist, and return its qualified name."""
        database = self.name(spec).rpartition(".")[0]
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :home",
                args={"home": self._home(database)},
            )
        Table(spark, self.name(spec)).create_if_absent(
            spec, f"{self.root}/{spec.name}", first_rows
        )
        return self.name(spec)

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{table}"

    def _home(self, database: str) -> str:
        return self.root


class LayeredWarehouse(Warehouse):
    """A warehouse with one schema per layer, as in `main.bronze.jobs`, and audit time columns of type TIMESTAMP.

    `database` is the catalog, optionally followed by a dot and a schema prefix: `main.hr_` gives `main.hr_bronze.jobs`.
    Tables that belong to no layer, such as the run log, go into the gold schema.
    """

    def place(self, table: str) -> tuple[str, str]:
        """Return the table's layer and its name within that layer."""
        layer, _, name = _LAYERED_TABLE_NAMES.get(table, table).partition("_")
        return (layer, name) if layer in LAYERS else ("gold", table)

    def create(
        self, spark: SparkSession, spec: TableSpec, first_rows: str | None = None
    ) -> str:
        renames = (
            {"tested_tables": LAYERED_SCOPE_COLUMN} if spec == CHECK_RESULTS else {}
        )
        type_overrides = {name: TimestampType() for name in AUDIT_TIME_COLUMNS}
        schema = columns(
            **{
                renames.get(field.name, field.name): type_overrides.get(
                    field.name, field.dataType
                )
                for field in spec.schema
            }
        )
        return super().create(spark, replace(spec, schema=schema), first_rows)

    def _qualified(self, table: str) -> str:
        catalog, _, prefix = self.database.partition(".")
        return f"{catalog}.{prefix}{'.'.join(self.place(table))}"

    def _home(self, database: str) -> str:
        """Return the schema's location. Dropping a schema deletes its directory, so it must not contain other layers."""
        return f"{self.root}/_schemas/{database}"
