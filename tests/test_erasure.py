"""Tests for erasing names past the retention cutoff. All personal data is synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hireforge.feeds import BATCH_COLUMN, HIRES
from hireforge.operators.sizes import BROADCAST_BYTES_CONF
from hireforge.plans.erasure import erase_names
from hireforge.sources.tables import ConcurrentWriteError, Table
from tests.support.frames import (
    FEBRUARY,
    JANUARY,
    to_multiset,
    create_df,
    settings,
    read_table_rows,
)
from tests.support.jobs import list_data_files, killed_in_overwrite, count_shuffled_rows

EXPECTED_SILVER_ROWS = to_multiset(
    [(1, None), (2, "rehired"), (3, "on the day"), (None, None), (None, "undated")]
)
EXPECTED_BRONZE_ROWS = to_multiset(
    [
        ("01", None),
        ("2", "rehired"),
        ("n/a", None),
        ("3", "on the day"),
        ("4", "undated"),
    ]
)


@pytest.fixture
def erase(spark, hires):
    hires.add_batch(
        JANUARY, ("01", "expired"), ("2", "rehired", "2015"), ("n/a", "expired", "2019")
    )
    hires.add_batch(
        FEBRUARY, ("3", "on the day", "2020-01-01"), ("4", "undated", "pending")
    )
    hires.add_silver(
        (1, "expired", "2019-12-31"), (2, "rehired", "2021"), (3, "on the day")
    )
    hires.add_silver((None, "expired", "1970"), (None, "undated"))
    return partial(
        erase_names,
        spark,
        date(2020, 1, 1),
        hires.bronze,
        hires.silver,
        "erase",
        hires.log,
    )


def test_erases_only_expired_names_from_storage(spark, warehouse, hires, erase):
    unaffected_files = list_data_files(spark, hires.bronze, "=2022-02")
    assert [
        (result.names_erased, result.leftovers) for result in (erase(), erase())
    ] == [(4, []), (0, [])]
    assert (hires.names(), read_table_rows(spark, hires.bronze, "id", "name")) == (
        EXPECTED_SILVER_ROWS,
        EXPECTED_BRONZE_ROWS,
    )
    assert unaffected_files <= list_data_files(spark, hires.bronze)
    all_files = Path(warehouse.root).rglob("*.parquet")
    assert not any(
        "expired" in str(pq.read_table(path).to_pylist()) for path in all_files
    )
    assert hires.runs() == to_multiset(
        [("erase", "Success", 10, 4), ("erase", "Success", 10, 0)]
    )


def test_rows_within_retention_period_are_not_shuffled(spark, hires, erase):
    recent_ids = range(100, 1100)
    hires.add_batch(
        JANUARY,
        *((str(key), "recent", "2021") for key in recent_ids),
        ("1", "expired", "pending"),
    )
    hires.add_silver(*((key, "recent", "2021") for key in recent_ids))
    with settings(spark, {BROADCAST_BYTES_CONF: "0"}):
        # Only the IDs and dates of recent rows are shuffled, once per layer.
        assert count_shuffled_rows(spark, erase) < 2.5 * len(recent_ids)
    assert hires.names() == EXPECTED_SILVER_ROWS + to_multiset(
        (key, "recent") for key in recent_ids
    )
    added_rows = to_multiset((str(key), "recent") for key in recent_ids) + to_multiset(
        [("1", None)]
    )
    assert (
        read_table_rows(spark, hires.bronze, "id", "name")
        == EXPECTED_BRONZE_ROWS + added_rows
    )


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_recovers_rows_and_progress_after_crash_during_overwrite(
    spark, hires, erase, layer
):
    silver_table = Table(spark, hires.silver)
    silver_table.replace(silver_table.read(), {"mark": "kept"})
    with killed_in_overwrite(getattr(hires, layer)):
        erase()
    interrupted_table = Table(spark, getattr(hires, layer))
    with pytest.raises(ConcurrentWriteError):
        interrupted_table.append(interrupted_table.read())

    assert any(path.endswith("v00000000") for path in erase().leftovers)
    assert (hires.names(), read_table_rows(spark, hires.bronze, "id", "name")) == (
        EXPECTED_SILVER_ROWS,
        EXPECTED_BRONZE_ROWS,
    )
    assert Table(spark, hires.silver).progress == {"mark": "kept"}


def test_rejects_truncating_overwrite_and_leaves_table_writable(
    spark, warehouse, hires
):
    bronze_table = f"{warehouse.database}.hand_made"
    df = create_df(
        spark, [("1", "expired", "2015", None, None, JANUARY)], HIRES.bronze_schema
    )
    df.write.saveAsTable(bronze_table, partitionBy=BATCH_COLUMN)
    with pytest.raises(ValueError, match="would be emptied"):
        erase_names(
            spark, date(2020, 1, 1), bronze_table, hires.silver, "erase", hires.log
        )
    assert Table(spark, bronze_table).append(df) == 1
