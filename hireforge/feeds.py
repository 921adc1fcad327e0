"""Definitions of the feeds that the warehouse ingests. Adding a feed only requires declaring it."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BATCH_COLUMN = "process_date"
"""The bronze column that holds the ingestion timestamp, which also identifies the row's batch."""


class UnknownFeedError(LookupError):
    """Raised when a job references an undeclared feed."""

    def __init__(self, name: str) -> None:
        super().__init__("Invalid file parameter")
        self.name = name


@dataclass(frozen=True)
class Feed:
    """A source of headerless CSV files.

    `columns` maps each field name, in file order, to its silver data type. `keys` are the
    merge keys used to upsert records.
    """

    name: str
    columns: Mapping[str, DataType] = field(hash=False)
    keys: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.name != self.name.lower():
            raise ValueError(f"Feed names are lower case, got {self.name!r}")
        if not self.keys or not set(self.keys) <= set(self.columns):
            raise ValueError(
                f"Feed {self.name} needs keys from among its columns, got {self.keys}"
            )

    def with_column(self, name: str, data_type: DataType) -> Feed:
        """Return a copy of the feed with a column appended to its schema."""
        return replace(self, columns={**self.columns, name: data_type})

    @property
    def values(self) -> list[str]:
        """The non-key columns, in the order used to break ties between record versions."""
        return [name for name in self.columns if name not in self.keys]

    @property
    def file_schema(self) -> StructType:
        """The raw file schema. All fields are strings so that ingestion is lossless."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def bronze_schema(self) -> StructType:
        return self.file_schema.add(BATCH_COLUMN, TimestampNTZType())

    @property
    def silver_schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


HIRES = Feed(
    "hired_employees",
    {
        "id": LongType(),
        "name": StringType(),
        "datetime": StringType(),
        "department_id": LongType(),
        "job_id": LongType(),
    },
    keys=("id",),
)
DEPARTMENTS = Feed(
    "departments", {"id": LongType(), "department": StringType()}, keys=("id",)
)
JOBS = Feed("jobs", {"id": LongType(), "jobs": StringType()}, keys=("id",))

LOOKUPS = (DEPARTMENTS, JOBS)
FEEDS = (HIRES, *LOOKUPS)

LOOKUP_BY_COLUMN = {"department_id": DEPARTMENTS, "job_id": JOBS}
"""Maps each foreign key of the hires feed to the lookup feed it references."""

COLUMN_BY_LOOKUP = {feed: column for column, feed in LOOKUP_BY_COLUMN.items()}


def find_feed(name: str, feeds: Iterable[Feed] = FEEDS) -> Feed:
    """Look up a feed by name. Matching is case-insensitive, but whitespace is not trimmed."""
    for feed in feeds:
        if feed.name == name.lower():
            return feed
    raise UnknownFeedError(name)


def feeds_from_json(text: str) -> tuple[Feed, ...]:
    """Parse feed definitions like [{"name": "offices", "columns": "id BIGINT, city STRING", "keys": ["id"]}]."""

    def build_feed(name: str, columns: str, keys: list[str]) -> Feed:
        return Feed(
            name,
            {column.name: column.dataType for column in StructType.fromDDL(columns)},
            tuple(keys),
        )

    return tuple(build_feed(**definition) for definition in json.loads(text))
