"""Crash-safe writes to Spark catalog tables, so an interrupted job can simply be rerun.

Plain Parquet has no MERGE, and its INSERT OVERWRITE empties a table before writing. An unpartitioned
table is therefore replaced by writing a new version directory and pointing the catalog at it, while
appends are staged and moved into the table once fully written. Readers use `spark.table`.

Tables created elsewhere are also supported, and stage their data in a hidden subdirectory.
Tables with another format or layout use Spark's own writer and get only its crash-safety guarantees.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, pmod, struct
from pyspark.sql.types import StructType

from hireforge.functions.times import clock_reading, to_instant
from hireforge.sources import versions
from hireforge.sources.catalog import BucketSpec, CatalogEntry
from hireforge.sources.files import NO_SUCCESS_MARKER, OwnedFolder, StoragePath
from hireforge.sources.scratch import ScratchFolder

_HIDDEN_ROOT = "_hireforge"
_RECEIPTS_FOLDER = "_appends"
_STAGING_FOLDER = "_staging"
_MOVE_STARTED_MARKER = "_move_began"
_BUCKETS = "buckets"

AUDIT_TIME_COLUMNS = ("process_date", "start_date", "end_date")
"""Audit timestamp columns. Jobs read them as warehouse wall-clock time even if a table stores them as TIMESTAMP."""

# Spark's writer uses one temporary directory per table, so its writes to the same table must be serialized.
_TABLE_LOCKS: dict[str, Lock] = defaultdict(Lock)

Progress = Mapping[str, object] | Callable[[], Mapping[str, object]]
"""Progress metadata stored with a table's data. A callable runs after the write, so it can use observed metrics."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job replaced the table after this job read it."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning, independent of its storage location."""

    name: str
    schema: StructType = field(hash=False)
    partition_column: str | None = None


class Table:
    """A per-job handle to a catalog table. All writes match columns by name and return their row count."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self._entry = CatalogEntry(spark, name)
        self._own_versions: list[OwnedFolder] = []

    def create_if_absent(
        self, spec: TableSpec, table_dir: str, seed_path: str | None = None
    ) -> None:
        """Register the table over any existing data in `table_dir`, so a new session sees earlier writes.

        `seed_path` points to existing Parquet data that backs an unpartitioned table until it is first
        replaced. The seed data is never copied or modified.
        """
        if self.spark.catalog.tableExists(self.name):
            self._finish_interrupted_writes()
            return
        root = StoragePath.of(self.spark, table_dir)
        location = root if spec.partition_column else versions.get_current_version(root)
        if seed_path and location.name == versions.FIRST_VERSION:
            self._entry.create(
                spec.schema, StoragePath.of(self.spark, seed_path), own_folder=root
            )
            return
        location.make_folder()
        self._entry.create(
            spec.schema,
            location,
            partition_column=spec.partition_column,
            buckets=_get_bucket_spec(location),
        )
        if spec.partition_column and (partition_dirs := root.names()):
            self._entry.add_partitions(partition_dirs)
        if (
            (root / _HIDDEN_ROOT if spec.partition_column else root) / _STAGING_FOLDER
        ).names():
            self._finish_interrupted_writes()

    def read(self) -> DataFrame:
        """Read the table's current data. A later `replace` fails if another job has replaced it in the meantime."""
        self._entry.refresh()
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        ltz_columns = [
            name for name in AUDIT_TIME_COLUMNS if (name, "timestamp") in df.dtypes
        ]
        return (
            df.withColumns({name: clock_reading(col(name)) for name in ltz_columns})
            if ltz_columns
            else df
        )

    @property
    def columns(self) -> list[str]:
        return self._entry.columns

    @property
    def format(self) -> str:
        return self._entry.format

    @property
    def buckets(self) -> BucketSpec | None:
        return self._entry.buckets

    @property
    def partition_column(self) -> str | None:
        return self._entry.partition_column

    def partitions(self) -> list:
        """Return partition values in ascending order, null first. Reads only catalog metadata."""
        return sorted(
            self._entry.partitions(), key=lambda value: (value is not None, value)
        )

    @property
    def version(self) -> str:
        """The name of an unpartitioned table's current version. Each `replace` changes it."""
        if not self._entry.is_plain_parquet or self._shows_adopted_files():
            return versions.FIRST_VERSION
        name = self._entry.location.name
        return name if versions.is_version(name) else versions.FIRST_VERSION

    @property
    def progress(self) -> dict:
        """The progress metadata that jobs have stored with the current data."""
        return (
            versions.read_progress(self._root / self.version)
            if self._entry.is_plain_parquet
            else self._entry.progress
        )

    @property
    def rewrite_receipt(self) -> StoragePath:
        """The receipt path for a pending rewrite. It is outside the data directory, which the overwrite clears."""
        location = self._entry.location
        if self._entry.own_folder or versions.is_version(location.name):
            return self._root / "_rewrites" / "open"
        return location.parent / f"_rewrites-{location.name}" / "open"

    def leftovers(self) -> list[StoragePath]:
        """List directories of stale data from earlier runs that the table no longer needs."""
        roots = [
            self.rewrite_receipt.parent,
            *([self._root / _STAGING_FOLDER] if self._entry.is_plain_parquet else []),
        ]
        candidates = [
            root / name
            for root in roots
            for name in root.names()
            if not name.endswith(".done")
        ]
        if self.version != versions.FIRST_VERSION:
            candidates += versions.list_superseded_versions(self._root)
            if self._root.name == _HIDDEN_ROOT:
                candidates += [
                    self._root.parent / name for name in self._root.parent.names()
                ]
        return [
            path
            for path in candidates
            if any(file.endswith(".parquet") for file in path.files())
        ]

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        in_buckets: BucketSpec | None = None,
    ) -> int:
        """Replace the table's contents with `df`, which may be derived from the table itself.

        The replacement is atomic. `progress` is committed together with the data, so a job can later
        check whether its input was applied. `in_buckets` declares that `df` is already bucketed by
        that spec, which becomes the table's layout.
        """
        if self.partition_column:
            raise ValueError(
                f"{self.name} is partitioned, so it cannot be replaced in one step"
            )
        if in_buckets not in (None, self.buckets) and not (
            self._entry.is_plain_parquet and self._entry.is_external
        ):
            raise ValueError(
                f"{self.name} is no external Parquet table, so its buckets cannot be changed"
            )

        def build_progress() -> dict:
            layout = {_BUCKETS: in_buckets} if in_buckets else {}
            return {
                **self.progress,
                **layout,
                **(progress() if callable(progress) else progress or {}),
            }

        df = self._aligned(df) if in_buckets else self._by_bucket(self._aligned(df))
        if self._entry.is_plain_parquet:
            return self._add_version(df, build_progress, in_buckets or self.buckets)
        with ScratchFolder(self.spark) as scratch:
            row_count = self._insert(scratch.materialize(df), overwrite=True)
        if new_progress := build_progress():
            self._entry.set_progress(new_progress)
        return row_count

    def overwrite_version(
        self, version: str, df: DataFrame, progress: Mapping[str, object]
    ) -> None:
        """Overwrite a version in place, leaving no copy of its old data. Intended for `rewrites`."""
        self.require_overwritable()
        if version != self.version:
            self._point_at(self._root / version, progress)
        self._insert(self._by_bucket(self._aligned(df)), overwrite=True)
        if version != versions.FIRST_VERSION:
            versions.finish_version(self._entry.location, progress)

    def truncate(self) -> None:
        """Remove all rows from an unpartitioned table."""
        df = self.read()
        if not df.isEmpty():
            self.replace(df.limit(0))

    def append(self, df: DataFrame) -> int:
        """Append `df`. Unlike writing directly to the table directory, this supports concurrent jobs.

        A failure rolls back any files already moved. After a crash mid-move, the next setup completes the move.
        """
        if not self._entry.is_plain_parquet:
            return self._insert(self._aligned(df), overwrite=False)
        staging_dir, row_count = self._stage(df)
        files = staging_dir.files()
        try:
            self._move_in(staging_dir, staging_dir.names(), is_one_step=len(files) <= 1)
        except Exception:
            self._move_back(staging_dir, files)
            raise
        staging_dir.remove()
        return row_count

    def append_once(self, df: DataFrame, token: str) -> int:
        """Append `df` idempotently. If an append with this `token` has already started, complete that one instead."""
        if self.append_began(token):
            return self.finish_append(token)
        staging_dir, row_count = self._stage(df)
        receipt = {
            "folder": staging_dir.name,
            "rows": row_count,
            "entries": staging_dir.names(),
        }
        self._receipt(token, "staged").write_text(json.dumps(receipt))
        self.finish_append(token)
        staging_dir.remove()
        return row_count

    def finish_append(self, token: str) -> int:
        """Move a started append's remaining staged files into the table and return its total row count."""
        staged_path = self._receipt(token, "staged")
        done_path = self._receipt(token, "done")
        if done_path.exists():
            return json.loads(done_path.read_text())["rows"]
        receipt = json.loads(staged_path.read_text())
        self._move_in(
            self._root / _STAGING_FOLDER / receipt["folder"], receipt["entries"]
        )
        staged_path.rename(done_path)
        return receipt["rows"]

    def append_began(self, token: str) -> bool:
        """Return whether the append's data is durably stored, either in staging or in the table."""
        return self._receipt(token, "staged").exists() or self.append_finished(token)

    def append_finished(self, token: str) -> bool:
        return self._receipt(token, "done").exists()

    def require_overwritable(self) -> None:
        """Raise if overwriting this table would delete more data than intended."""
        self._require_own_location()
        if self.partition_column and not self._entry.overwrites_by_partition:
            raise ValueError(
                f"{self.name} lacks OPTIONS (partitionOverwriteMode 'dynamic') and would be emptied"
            )

    def replace_partitions(self, df: DataFrame, values: Iterable = ()) -> int:
        """Overwrite the partitions present in `df`, and drop any partition in `values` that receives no rows."""
        self.require_overwritable()
        observation = Observation()
        written_partitions = collect_set(struct(self.partition_column)).alias("filled")
        observed_df = self._aligned(df).observe(
            observation, count("*").alias("rows"), written_partitions
        )
        observed_df.write.insertInto(self.name, overwrite=True)
        if empty_partitions := set(values) - {
            row[0] for row in observation.get["filled"]
        }:
            self.drop_partitions(empty_partitions)
        return observation.get["rows"]

    def drop_partitions(self, values: Iterable) -> None:
        """Drop the given partitions along with their data."""
        self._require_own_location()
        catalog_partitions = self._entry.partitions()
        for value in catalog_partitions.keys() & set(values):
            self._entry.drop_partition(catalog_partitions[value])

    def add_column(self, name: str, sql_type: str) -> None:
        """Add a column if it does not exist. It is null for existing rows."""
        if name not in self._entry.columns:
            self._entry.add_column(name, sql_type)

    @cached_property
    def _root(self) -> StoragePath:
        """The root directory for versions and staged data. Only plain Parquet tables have one."""
        if not self._entry.is_plain_parquet:
            raise ValueError(
                f"{self.name} must be a plain Parquet table for an append to take effect exactly once"
            )
        location = self._entry.location
        default_root = (
            location.parent
            if versions.is_version(location.name)
            else location / _HIDDEN_ROOT
        )
        return self._entry.own_folder or default_root

    def _shows_adopted_files(self) -> bool:
        table_dir = self._entry.own_folder
        return table_dir is not None and str(table_dir) != str(
            self._entry.location.parent
        )

    def _require_own_location(self) -> None:
        if self._shows_adopted_files():
            raise ValueError(
                f"{self.name} shows files outside its own folder, which are never written to"
            )

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Reorder and cast `df` to match the table schema. Raise on missing or extra columns."""
        if sorted(map(str.lower, df.columns)) != sorted(
            map(str.lower, self._entry.columns)
        ):
            raise ValueError(
                f"{self.name} has the columns {self._entry.columns}, but the rows have {df.columns}"
            )
        target_df = self.spark.table(self.name)
        ltz_columns = [name for name, dtype in target_df.dtypes if dtype == "timestamp"]
        if ntz_columns := [
            name for name in ltz_columns if (name, "timestamp_ntz") in df.dtypes
        ]:
            df = df.withColumns({name: to_instant(col(name)) for name in ntz_columns})
        return df.to(target_df.schema)

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by bucket ID. Otherwise every task would write a file for every bucket."""
        if not self.buckets:
            return df
        with_bucket_df = df.withColumn(
            "_bucket", pmod(F.hash(*self.buckets.keys), self.buckets.count)
        )
        return with_bucket_df.hint("rebalance", "_bucket").drop("_bucket")

    def _insert(self, df: DataFrame, overwrite: bool) -> int:
        observation = Observation()
        with _TABLE_LOCKS[self.name]:
            df.observe(observation, count("*").alias("rows")).write.insertInto(
                self.name, overwrite
            )
        return observation.get["rows"]

    def _write(
        self, df: DataFrame, output_dir: OwnedFolder, buckets: BucketSpec | None
    ) -> int:
        """Write `df` to a new directory. Rows are counted during the write, so `df` is evaluated only once."""
        if self.rewrite_receipt.exists():
            raise ConcurrentWriteError(
                f"{self.name} is being rewritten; if that job was stopped, run it again first"
            )
        observation = Observation()
        writer = (
            df.observe(observation, count("*").alias("rows"))
            .write.options(**NO_SUCCESS_MARKER)
            .mode("append")
        )
        if not buckets:
            writer.parquet(str(output_dir), partitionBy=self.partition_column)
            return observation.get["rows"]
        # Spark only supports bucketed writes to tables, so temporarily register the directory as one.
        temp_table = CatalogEntry(
            self.spark,
            temp_name := f"{''.join(self.name.rpartition('.')[:2])}draft_{uuid4().hex}",
        )
        temp_table.create(df.schema, output_dir, buckets=buckets)
        try:
            writer.insertInto(temp_name)
        finally:
            temp_table.unregister()
        return observation.get["rows"]

    def _add_version(
        self,
        df: DataFrame,
        build_progress: Callable[[], dict],
        buckets: BucketSpec | None,
    ) -> int:
        old_version = self.version
        version = versions.begin_version(self._root, after=old_version)
        try:
            row_count = self._write(df, version, buckets)
            progress = build_progress()
            if versions.get_current_version(self._root).name != old_version:
                raise ConcurrentWriteError(
                    f"{self.name} was replaced by another job; run setup and try again"
                )
        except Exception:
            version.remove()
            raise
        versions.finish_version(version, progress)
        self._point_at(version, progress)
        self._own_versions.append(version)
        # Retain the previous version for readers that are still scanning it.
        while len(self._own_versions) > 2:
            self._own_versions.pop(0).remove()
        return row_count

    def _point_at(self, version: StoragePath, progress: Mapping) -> None:
        buckets = (
            BucketSpec(*progress[_BUCKETS]) if _BUCKETS in progress else self.buckets
        )
        if buckets == self.buckets:
            self._entry.set_location(version)
            return
        schema = self.spark.table(self.name).schema
        self._entry.unregister()
        self._entry.create(schema, version, buckets=buckets)
        self._entry.refresh()

    def _stage(self, df: DataFrame) -> tuple[OwnedFolder, int]:
        staging_root = self._root / _STAGING_FOLDER
        self._require_own_location()
        df = self._by_bucket(self._aligned(df))
        staging_dir = OwnedFolder(staging_root, "rows")
        try:
            return staging_dir, self._write(df, staging_dir, self.buckets)
        except Exception:
            staging_dir.remove()
            raise

    def _move_in(
        self, staging_dir: StoragePath, entries: list[str], is_one_step: bool = False
    ) -> None:
        if not is_one_step:
            (staging_dir / _MOVE_STARTED_MARKER).make_folder()
        staging_dir.move_files(self._entry.location)
        if self.partition_column:
            self._entry.add_partitions(entries)
        self.spark.catalog.refreshTable(self.name)

    def _move_back(self, staging_dir: OwnedFolder, files: Iterable[str]) -> None:
        for file in files:
            if not (staging_dir / file).exists():
                (staging_dir / file).parent.make_folder()
                (self._entry.location / file).rename(staging_dir / file)
        staging_dir.remove()
        self.spark.catalog.refreshTable(self.name)

    def _receipt(self, token: str, state: str) -> StoragePath:
        return self._root / _RECEIPTS_FOLDER / f"{token}.{state}"

    def _finish_interrupted_writes(self) -> None:
        """Roll forward replacements and appends that were interrupted after their commit point."""
        if not self._entry.is_plain_parquet:
            return
        version = versions.get_current_version(self._root)
        if version.name not in (versions.FIRST_VERSION, self.version):
            self._point_at(version, versions.read_progress(version))
        for name in (self._root / _STAGING_FOLDER).names():
            staging_dir = self._root / _STAGING_FOLDER / name
            if (staging_dir / _MOVE_STARTED_MARKER).exists() and staging_dir.files():
                self._move_in(
                    staging_dir,
                    sorted({*staging_dir.names(), *self._entry.location.names()}),
                )


def _get_bucket_spec(version: StoragePath) -> BucketSpec | None:
    stored_spec = versions.read_progress(version).get(_BUCKETS)
    return BucketSpec(*stored_spec) if stored_spec else None
