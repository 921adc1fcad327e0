"""Read and update table metadata in the Spark catalog: columns, location and partitions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, transform
from pyspark.sql.types import StructType

from hireforge.functions.times import clock_reading
from hireforge.sources.files import StoragePath

# Property values are hex-encoded because Spark redacts properties containing words like "url" or "token".
_OWNED_FOLDER_PROPERTY = "hireforge.ownFolder"
_PROGRESS_PROPERTY = "hireforge.progress"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_PARSERS = {
    "int": int,
    "bigint": int,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


class BucketSpec(NamedTuple):
    """Native Spark bucketing spec: rows are hashed by `keys` into `count` buckets."""

    count: int
    keys: Sequence[str]


class CatalogEntry:
    """A table's catalog metadata, cached on first access, and the DDL operations that modify it."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._name = name

    @property
    def columns(self) -> list[str]:
        return [column["name"] for column in self._details["columns"]]

    @property
    def partition_column(self) -> str | None:
        return next(iter(self._details.get("partition_columns", ())), None)

    @property
    def location(self) -> StoragePath:
        """The storage location that the table is currently read from."""
        return StoragePath.of(self._spark, self._details["location"])

    @property
    def own_folder(self) -> StoragePath | None:
        """The directory for the table's versions, if it was created over files it does not own."""
        path = self._property(_OWNED_FOLDER_PROPERTY)
        return StoragePath.of(self._spark, path) if path else None

    @property
    def progress(self) -> dict:
        """Job progress markers, stored as a property for tables without version directories."""
        return json.loads(self._property(_PROGRESS_PROPERTY) or "{}")

    @property
    def format(self) -> str:
        return self._details.get("provider", "").lower()

    @property
    def buckets(self) -> BucketSpec | None:
        keys = self._details.get("bucket_columns")
        return BucketSpec(self._details["num_buckets"], keys) if keys else None

    @property
    def is_external(self) -> bool:
        """Whether the table is external, so dropping it preserves its files."""
        return self._details.get("type") == "EXTERNAL"

    @property
    def is_plain_parquet(self) -> bool:
        """Whether this is a Parquet table with at most one partition column or unsorted buckets, but not both."""
        layout_levels = len(self._details.get("partition_columns", ())) + bool(
            self.buckets
        )
        return (
            self.format == "parquet"
            and layout_levels <= 1
            and not self._details.get("sort_columns")
        )

    @property
    def overwrites_by_partition(self) -> bool:
        """Whether the table uses dynamic partition overwrite regardless of the session setting."""
        return (
            self._details.get("storage_properties", {}).get("partitionOverwriteMode")
            == "dynamic"
        )

    def partitions(self) -> dict:
        """Map each typed partition value to its string representation in the catalog."""
        if not self.partition_column:
            raise ValueError(f"{self._name} is not partitioned")
        column_types = {
            column["name"]: column["type"]["name"]
            for column in self._details["columns"]
        }
        partition_rows = self._sql(f"SHOW PARTITIONS {self._name}").collect()
        encoded_values = (
            path.split("/")[0].partition("=")[2] for (path,) in partition_rows
        )
        raw_values = [
            None if encoded == _NULL_PARTITION else unquote(encoded)
            for encoded in encoded_values
        ]
        if column_types[self.partition_column] == "timestamp_ltz":
            # Spark formats these values in the session time zone.
            timestamps = from_json(lit(json.dumps(raw_values)), "array<string>").cast(
                "array<timestamp>"
            )
            values = (
                self._sql("VALUES (0)")
                .select(transform(timestamps, clock_reading))
                .first()[0]
            )
            return dict(zip(values, raw_values, strict=True))
        parse = _PARTITION_PARSERS.get(column_types[self.partition_column], str)
        return {
            None if raw_value is None else parse(raw_value): raw_value
            for raw_value in raw_values
        }

    def refresh(self) -> None:
        self._details = self._describe()

    def create(
        self,
        schema: StructType,
        location: StoragePath,
        *,
        partition_column: str | None = None,
        buckets: BucketSpec | None = None,
        own_folder: StoragePath | None = None,
    ) -> None:
        """Register an external table. Dropping it never removes its files."""
        clauses = [
            "USING PARQUET OPTIONS (partitionOverwriteMode 'dynamic') LOCATION :location"
        ]
        if partition_column:
            clauses.append(f"PARTITIONED BY (`{partition_column}`)")
        if buckets:
            clauses.append(
                f"CLUSTERED BY (`{'`, `'.join(buckets.keys)}`) INTO {buckets.count} BUCKETS"
            )
        if own_folder:
            clauses.append(
                f"TBLPROPERTIES ('{_OWNED_FOLDER_PROPERTY}' = '{str(own_folder).encode().hex()}')"
            )
        statement = f"CREATE TABLE IF NOT EXISTS {self._name} ({schema.toDDL()}) {' '.join(clauses)}"
        self._sql(statement, location=str(location))

    def unregister(self) -> None:
        """Drop an external table from the catalog."""
        self._sql(f"DROP TABLE {self._name}")

    def set_progress(self, progress: Mapping[str, object]) -> None:
        encoded = json.dumps(progress).encode().hex()
        self._sql(
            f"ALTER TABLE {self._name} SET TBLPROPERTIES ('{_PROGRESS_PROPERTY}' = '{encoded}')"
        )
        self.refresh()

    def set_location(self, location: StoragePath) -> None:
        self._sql(
            f"ALTER TABLE {self._name} SET LOCATION :location", location=str(location)
        )
        self._details["location"] = str(location)

    def add_column(self, name: str, sql_type: str) -> None:
        self._sql(f"ALTER TABLE {self._name} ADD COLUMNS (`{name}` {sql_type})")
        self.refresh()

    def add_partitions(self, folder_names: Iterable[str]) -> None:
        """Register the given subdirectories of the table location as partitions, ignoring non-partition names."""
        prefix = f"{self.partition_column}="
        raw_values = [
            unquote(name.removeprefix(prefix))
            for name in folder_names
            if name.startswith(prefix)
        ]
        values = {
            f"value{index}": None if raw_value == _NULL_PARTITION else raw_value
            for index, raw_value in enumerate(raw_values)
        }
        if values:
            clauses = " ".join(
                f"PARTITION (`{self.partition_column}` = :{param_name})"
                for param_name in values
            )
            self._sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {clauses}", **values)

    def drop_partition(self, raw_value: str | None) -> None:
        """Truncate and drop a partition, so that re-registering the table does not restore its rows."""
        partition_spec = f"PARTITION (`{self.partition_column}` = :value)"
        nulls = ", ".join(["NULL"] * (len(self.columns) - 1))
        self._sql(
            f"INSERT OVERWRITE {self._name} {partition_spec} SELECT {nulls} WHERE false",
            value=raw_value,
        )
        self._sql(
            f"ALTER TABLE {self._name} DROP IF EXISTS {partition_spec}", value=raw_value
        )

    @cached_property
    def _details(self) -> dict:
        return self._describe()

    def _describe(self) -> dict:
        try:
            return json.loads(
                self._sql(f"DESCRIBE TABLE EXTENDED {self._name} AS JSON").collect()[0][
                    0
                ]
            )
        except AnalysisException as error:
            if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
                raise
        # V2 tables are written by their catalog plugin, so their storage layout is not needed here.
        columns = [{"name": name} for name in self._spark.table(self._name).columns]
        return {
            "columns": columns,
            "table_properties": dict(
                self._sql(f"SHOW TBLPROPERTIES {self._name}").collect()
            ),
        }

    def _property(self, name: str) -> str:
        return bytes.fromhex(
            self._details.get("table_properties", {}).get(name, "")
        ).decode()

    def _sql(self, statement: str, **values: object) -> DataFrame:
        return self._spark.sql(statement, args=values or None)
