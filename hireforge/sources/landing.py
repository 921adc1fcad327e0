"""Readers for the landing area, where source systems drop their files.

    <landing>/feed=<name>/landed_at=<yyyyMMddTHHmmss[.ffffff]>/<file>

Each `landed_at` directory is one delivery. A large file may be split into parts under a directory
named `file_name=<name>.parts`. Special characters in directory names are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    replace,
    substring,
    substring_index,
    to_timestamp_ntz,
    url_decode,
    when,
)

from hireforge.feeds import Feed
from hireforge.functions.csv_lines import parse_csv_lines
from hireforge.sources.files import StoragePath, is_hidden

_LANDED_AT_PATTERN = "yyyyMMdd'T'HHmmss[.SSSSSS]"
_PARTS_PREFIX = "file_name="
_PARTS_SUFFIX = ".parts"
_LINE = "_line"


class HiddenFileError(OSError):
    """Raised when a delivery contains a data file that Spark would skip as hidden or that is still being copied."""


@dataclass(frozen=True, order=True)
class Delivery:
    """The files of one feed that arrived together. `feed` keeps the source system's spelling."""

    landed_at: datetime
    feed: str
    path: str


def list_deliveries(spark: SparkSession, landing_path: str) -> list[Delivery]:
    """List all deliveries in the landing area, oldest first. Only directory names are read."""
    landing_dir = StoragePath.of(spark, landing_path)
    if not landing_dir.exists():
        raise FileNotFoundError(f"The landing area {landing_path} does not exist")
    return sorted(
        Delivery(datetime.fromisoformat(landed_at), feed, str(delivery_dir))
        for feed, feed_dir in _list_partition_folders(landing_dir, "feed")
        for landed_at, delivery_dir in _list_partition_folders(feed_dir, "landed_at")
    )


def read_text(spark: SparkSession, source_path: str | Sequence[str]) -> DataFrame:
    """Read files, directories or globs into a `value` column with one row per line."""
    paths = [source_path] if isinstance(source_path, str) else list(source_path)
    lines_df = spark.read.text(paths, recursiveFileLookup=True)
    for path in paths:
        require_no_hidden_files(spark, path)
    return lines_df


def read_records(
    spark: SparkSession, source_path: str | Sequence[str], feed: Feed
) -> DataFrame:
    """Read CSV records from files, directories or globs using the feed's all-string schema."""
    return parse_csv_lines(
        read_text(spark, source_path).toDF(_LINE), feed.file_schema, _LINE
    ).drop(_LINE)


def stream_records(
    spark: SparkSession, feed_dir: str, feed: Feed, **options: object
) -> DataFrame:
    """Stream a feed's records as deliveries land, adding `file_name` and `landed_at` columns."""
    require_no_hidden_files(spark, feed_dir)
    raw_df = spark.readStream.options(recursiveFileLookup=True, **options).text(
        feed_dir
    )
    lines_df = raw_df.select(col("value").alias(_LINE), *source_file_columns())
    return parse_csv_lines(lines_df, feed.file_schema, _LINE).drop(_LINE)


def require_no_hidden_files(spark: SparkSession, pattern: str) -> None:
    """Raise if Spark would silently skip data files. Empty files and Hadoop checksums and markers are ignored."""
    hidden = [
        file
        for match in StoragePath.of(spark, pattern).matches()
        for file, size in match.files().items()
        if size and is_hidden(file) and not file.endswith((".crc", "_SUCCESS"))
    ]
    if hidden:
        raise HiddenFileError(
            f"Spark would skip {len(hidden)} of the files in {pattern} by name, such as {hidden[0]}"
        )


def source_file_columns() -> list[Column]:
    """Return `file_name` and `landed_at` columns derived from the file path of a landing area scan."""
    relative_path = substring_index("_metadata.file_path", "/landed_at=", -1)
    entry = _percent_decode(
        substring_index(substring_index(relative_path, "/", 2), "/", -1)
    )
    is_multipart = entry.startswith(_PARTS_PREFIX) & entry.endswith(_PARTS_SUFFIX)
    encoded_name = substring(
        entry,
        len(_PARTS_PREFIX) + 1,
        length(entry) - len(_PARTS_PREFIX + _PARTS_SUFFIX),
    )
    return [
        when(is_multipart, _percent_decode(encoded_name))
        .otherwise(entry)
        .alias("file_name"),
        to_timestamp_ntz(
            substring_index(relative_path, "/", 1), lit(_LANDED_AT_PATTERN)
        ).alias("landed_at"),
    ]


def _percent_decode(text: Column) -> Column:
    plus_escaped = replace(text, lit("+"), lit("%2B"))
    return when(text.contains("%"), url_decode(plus_escaped)).otherwise(text)


def _list_partition_folders(
    parent: StoragePath, partition_key: str
) -> list[tuple[str, StoragePath]]:
    prefix = f"{partition_key}="
    return [
        (unquote(name.removeprefix(prefix)), parent / name)
        for name in parent.names()
        if name.startswith(prefix)
    ]
