"""Tests for casting raw rows to a target schema and deduplicating by key."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql.types import StructType

from hireforge.operators.batches import filter_latest_batch
from hireforge.operators.conform import conform_to_schema
from hireforge.operators.dedup import (
    deduplicate_by_key,
    get_latest_records,
    repeated_keys,
    replay_batches,
)
from tests.support.frames import FEBRUARY, JANUARY, to_multiset, create_df

BATCH_SCHEMA = "id INT, name STRING, process_date TIMESTAMP_NTZ"
TWO_BATCH_ROWS = [
    (1, "z", JANUARY),
    (1, None, FEBRUARY),
    (2, "b", JANUARY),
    (None, "x", JANUARY),
    (None, "w", FEBRUARY),
]


def test_target_schema_determines_columns_order_and_types(spark):
    rows = [("01", "x", "1.005", "2021-3-5"), ("9999999999", "y", "1e10", "44197")]
    raw_df = create_df(spark, rows, "ID STRING, unused STRING, pay STRING, day STRING")
    target_schema = StructType.fromDDL("day DATE, pay DECIMAL(12,2), id INT")
    conformed_df = conform_to_schema(raw_df, target_schema)
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert to_multiset(conformed_df) == to_multiset(
        [(date(2021, 3, 5), Decimal("1.01"), 1), (None, None, None)]
    )


def test_raises_when_target_column_is_missing_from_source(spark):
    with pytest.raises(ValueError, match="badge"):
        conform_to_schema(
            create_df(spark, [], "id STRING"),
            StructType.fromDDL("id INT, badge STRING"),
        )


def test_deduplication_keeps_same_whole_row_regardless_of_input_order(spark):
    versions = [("b", None), ("a", 9), (None, 99)]
    rows = [
        (key, *version)
        for key, ordering in enumerate(permutations(versions))
        for version in ordering
    ]
    deduplicated_df = deduplicate_by_key(
        create_df(spark, rows, "id INT, name STRING, job INT"), ["id"], count_as="rows"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (key, "b", None, 3) for key in range(6)
    )


def test_get_latest_records_uses_latest_batch_per_key_and_is_idempotent(spark):
    latest_df = get_latest_records(
        create_df(spark, TWO_BATCH_ROWS, BATCH_SCHEMA), ["id"]
    )
    assert to_multiset(latest_df) == to_multiset(
        [(1, None, FEBRUARY), (2, "b", JANUARY), (None, "w", FEBRUARY)]
    )
    assert to_multiset(get_latest_records(latest_df, ["id"])) == to_multiset(latest_df)


def test_replay_keeps_one_null_key_row_per_batch(spark):
    assert to_multiset(
        replay_batches(create_df(spark, TWO_BATCH_ROWS * 2, BATCH_SCHEMA), ["id"])
    ) == to_multiset(TWO_BATCH_ROWS[1:])


def test_null_keys_count_as_duplicates(spark):
    assert to_multiset(
        repeated_keys(create_df(spark, TWO_BATCH_ROWS, BATCH_SCHEMA), ["id"])
    ) == to_multiset([(1,), (None,)])


def test_latest_batch_excludes_rows_with_null_batch_time(spark):
    df = create_df(spark, [*TWO_BATCH_ROWS, (3, "c", None)], BATCH_SCHEMA)
    assert to_multiset(filter_latest_batch(df)) == to_multiset(
        [(1, None, FEBRUARY), (None, "w", FEBRUARY)]
    )
