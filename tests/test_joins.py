"""Tests that every lookup join and upsert strategy matches the reference implementation."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from hireforge.operators.joins import lookup_join
from hireforge.operators.sizes import BROADCAST_BYTES_CONF, TableSize
from hireforge.operators.skew import HOT_KEY_ROWS_CONF, find_hot_keys
from hireforge.operators.upsert import build_change_feed, upsert
from hireforge.sources.scratch import materialize
from tests.support.frames import to_multiset, create_df, get_physical_plan, settings

# Long enough that the lookup tables below exceed the 1000-byte broadcast threshold while their keys do not.
LONG_STRING = "w" * 2000
JOIN_STRATEGY_SETTINGS = {
    "broadcast": {},
    "keys broadcast": {BROADCAST_BYTES_CONF: "1000"},
    "keys broadcast, salted": {BROADCAST_BYTES_CONF: "1000", HOT_KEY_ROWS_CONF: "3"},
    "shuffled": {BROADCAST_BYTES_CONF: "0"},
    "shuffled, salted": {BROADCAST_BYTES_CONF: "0", HOT_KEY_ROWS_CONF: "3"},
}
RECORD_SCHEMA = "a INT, b STRING, value STRING"


@pytest.fixture(params=JOIN_STRATEGY_SETTINGS)
def every_way(spark, request):
    with settings(spark, JOIN_STRATEGY_SETTINGS[request.param]):
        yield


@pytest.fixture
def records():
    """Return target rows with hot, duplicate and partially null keys, and source rows with unique keys."""
    rng = Random(3)
    keys = [(a, b) for a in (None, 1, 2, 3, 4) for b in (None, "x", "y")]
    target_keys = (
        [(1, "x")] * 30
        + [(None, "x")] * 15
        + [(9, "x")] * 15
        + rng.choices(keys[:10], k=30)
    )
    target_rows = [
        (*key, rng.choice([None, "old", LONG_STRING])) for key in target_keys
    ]
    return target_rows, [(*key, rng.choice([None, LONG_STRING])) for key in keys[1:]]


def compute_expected_merge(target_rows, source_rows):
    source_by_key = {row[:2]: row for row in source_rows if None not in row[:2]}
    matched_keys = {row[:2] for row in target_rows} & source_by_key.keys()
    merged_rows = [
        (
            (*source_by_key[row[:2]], "updated")
            if row[:2] in matched_keys
            else (*row, "kept")
        )
        for row in target_rows
    ]
    return merged_rows + [
        (*row, "inserted") for row in source_rows if row[:2] not in matched_keys
    ]


@pytest.mark.usefixtures("every_way")
@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, how):
    left_df = create_df(
        spark,
        [(key, "r") for key in [1] * 20 + [None] * 10 + [7] * 10 + [2, 2, 3]],
        "key INT, r STRING",
    )
    lookup_df = create_df(
        spark,
        [(key, LONG_STRING) for key in (1, 1, 2, 4, None)],
        "key INT, label STRING",
    )
    assert to_multiset(lookup_join(left_df, lookup_df, ["key"], how)) == to_multiset(
        left_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("every_way")
def test_upsert_follows_merge_semantics(spark, records):
    target_df, source_df = (create_df(spark, rows, RECORD_SCHEMA) for rows in records)
    assert to_multiset(upsert(target_df, source_df, ["a", "b"])) == to_multiset(
        compute_expected_merge(*records)
    )


def test_applying_change_feed_to_target_yields_merged_table(spark, records):
    changes = build_change_feed(
        *(create_df(spark, rows, RECORD_SCHEMA) for rows in records), ["a", "b"]
    ).collect()
    preimages = to_multiset(row[1:] for row in changes if row.change == "before")
    postimages = to_multiset(row[1:] for row in changes if row.change != "before")
    assert to_multiset(records[0]) - preimages + postimages == to_multiset(
        row[:-1] for row in compute_expected_merge(*records)
    )
    assert not preimages & postimages


def test_upsert_rejects_duplicate_source_keys(spark):
    source_df = create_df(spark, [(1, "x", "one"), (1, "x", "two")], RECORD_SCHEMA)
    with pytest.raises(ValueError, match="several rows"):
        upsert(source_df.limit(0), source_df, ["a", "b"])


def test_sequenced_upsert_ignores_late_and_duplicate_rows(spark):
    schema = "id INT, version INT"
    target_df = create_df(spark, [(1, 5), (2, 5), (3, 5), (4, None)], schema)
    source_df = create_df(spark, [(1, 4), (2, 5), (3, 6), (4, 0)], schema)
    merged_df = upsert(target_df, source_df, ["id"], sequence_by=["version"])
    assert to_multiset(merged_df) == to_multiset(
        [(1, 5, "kept"), (2, 5, "kept"), (3, 6, "updated"), (4, 0, "updated")]
    )


def test_size_estimate_includes_nested_values(spark):
    schema = "id BIGINT, note STRUCT<text: STRING>, tags ARRAY<STRING>, marks MAP<STRING, INT>"
    baseline_size = TableSize.of(
        create_df(spark, [(1, None, None, None)], schema), ["id"]
    )
    populated_size = TableSize.of(
        create_df(
            spark,
            [
                (
                    1,
                    {"text": LONG_STRING},
                    [LONG_STRING, LONG_STRING],
                    [(LONG_STRING, 1)],
                )
            ],
            schema,
        ),
        ["id"],
    )
    assert (
        populated_size.key_bytes
        == baseline_size.key_bytes
        == TableSize.of_numbers(1, key_columns=1, columns=1).key_bytes
    )
    assert populated_size.row_bytes - baseline_size.row_bytes == pytest.approx(
        4 * len(LONG_STRING), rel=0.01
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup_df = materialize(spark.range(5000).withColumn("note", lit("x" * 20_000)))
    plan = get_physical_plan(
        lookup_join(spark.range(10**7), lookup_df, ["id"], "inner")
    )
    assert "ShuffledHashJoin" in plan


def count_rows_per_task(spark, *columns):
    """Return the row count per task for a skewed join where one key has 8,000 of 24,000 rows."""
    join_key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(24_000, numPartitions=8).select(join_key, *columns)
    joined_df = lookup_join(
        skewed_df, spark.range(100).toDF("key").withColumn("label", lit("x")), ["key"]
    )
    return [
        row[1]
        for row in joined_df.groupBy(spark_partition_id())
        .agg(count("*"), count("label"))
        .collect()
    ]


@pytest.mark.usefixtures("unfriendly")
def test_hot_key_is_distributed_evenly_across_tasks(spark):
    assert max(count_rows_per_task(spark, "id")) < 24_000 / 8 * 1.2


@pytest.mark.usefixtures("unfriendly")
def test_identical_rows_are_salted_by_input_partition(spark):
    assert max(count_rows_per_task(spark)) < 8_000


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(200_000), ["id"]) is None
