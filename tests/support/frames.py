"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireforge.operators.skew import HOT_KEY_ROWS_CONF
from hireforge.sources.tables import Table

# Force small tables through the large-table code paths: salted joins and multiple blocks per group.
# The session time zone observes DST, and ANSI mode is off, so casts are lenient.
STRESS_SETTINGS = {
    HOT_KEY_ROWS_CONF: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}

_UNTRUNCATED_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "10000"}

JANUARY, FEBRUARY, MARCH = (datetime(2022, month, 1) for month in (1, 2, 3))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, struct_type), struct_type)


def append_rows(spark: SparkSession, table_name: str, rows: Iterable[Sequence]) -> None:
    table = Table(spark, table_name)
    table.append(create_df(spark, rows, table.read().schema))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_table_rows(spark: SparkSession, table_name: str, *columns: str) -> Counter:
    return to_multiset(Table(spark, table_name).read().select(*(columns or ["*"])))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout, settings(
        df.sparkSession, _UNTRUNCATED_PLAN_SETTINGS
    ):
        df.explain()
    return stdout.getvalue()


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query a directory's Parquet files with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match the DuckDB result, ignoring row order and comparing floats with tolerance."""
    columns, expected = run_duckdb_query(data_dir, sql)
    assert result_df.columns == columns
    actual = [tuple(row) for row in result_df.collect()]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> list:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
