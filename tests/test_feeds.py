"""Tests for feed definitions and lookup by name."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DecimalType

from hireforge.feeds import JOBS, Feed, UnknownFeedError, feeds_from_json, find_feed
from hireforge.warehouse import BIGINT


def test_feed_lookup_is_case_insensitive():
    assert find_feed("JOBS") is JOBS


@pytest.mark.parametrize("name", ["", " jobs", "cost_centres"])
def test_rejects_unknown_feed_name(name):
    with pytest.raises(UnknownFeedError, match="Invalid file parameter"):
        find_feed(name)


@pytest.mark.parametrize(
    ("name", "keys"), [("Offices", ("id",)), ("offices", ()), ("offices", ("city",))]
)
def test_rejects_invalid_feed_definition(name, keys):
    with pytest.raises(ValueError, match="Feed"):
        Feed(name, {"id": BIGINT}, keys)


@pytest.mark.usefixtures("spark")
def test_feed_uses_strings_in_bronze_and_declared_types_in_silver():
    (feed,) = feeds_from_json(
        '[{"name": "offices", "columns": "id BIGINT, rent DECIMAL(12,2)", "keys": ["id"]}]'
    )
    assert feed == Feed("offices", {"id": BIGINT, "rent": DecimalType(12, 2)}, ("id",))
    assert (
        feed.bronze_schema.simpleString()
        == "struct<id:string,rent:string,process_date:timestamp_ntz>"
    )
    assert feed.silver_schema.simpleString() == "struct<id:bigint,rent:decimal(12,2)>"
