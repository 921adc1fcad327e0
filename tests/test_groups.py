"""Tests for window calculations and connected components against plain Python reference results."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hireforge.operators.components import connected_components
from hireforge.operators.groups import (
    BlockedGroupWindow,
    GroupWindow,
    min_after,
    apply_per_group,
    sum_after,
    sum_before,
)
from tests.support.frames import to_multiset, create_df

pytestmark = pytest.mark.usefixtures("unfriendly")

SERIES_BY_GROUP = {
    group: Random(size).choices(range(100), k=size)
    for group, size in {"hot": 120, None: 60, "plain": 5, "single": 1}.items()
}


@pytest.fixture
def rows(spark):
    data = [
        (group, index, value)
        for group, values in SERIES_BY_GROUP.items()
        for index, value in enumerate(values)
    ]
    return create_df(spark, data, "group STRING, at INT, value INT")


@pytest.fixture(params=[GroupWindow, BlockedGroupWindow])
def walk(request):
    return request.param(["group"])


def test_only_hot_groups_use_blocked_window(rows):
    def count_group_rows(df, window):
        return df.groupBy("group").agg(
            F.count("*"), lit(isinstance(window, BlockedGroupWindow)).alias("in_blocks")
        )

    expected = [
        ("hot", 120, True),
        (None, 60, True),
        ("plain", 5, False),
        ("single", 1, False),
    ]
    assert to_multiset(
        apply_per_group(rows, ["group"], count_group_rows)
    ) == to_multiset(expected)


def test_running_aggregates_span_block_boundaries(rows, walk):
    value_col = col("value")
    result_df = walk.running(
        rows,
        ["at"],
        before=sum_before(value_col),
        after=sum_after(value_col),
        least=min_after(value_col),
    )
    assert to_multiset(result_df) == to_multiset(
        (
            group,
            index,
            values[index],
            sum(values[:index]),
            sum(values[index + 1 :]),
            min(values[index + 1 :], default=None),
        )
        for group, values in SERIES_BY_GROUP.items()
        for index in range(len(values))
    )


@pytest.mark.parametrize("count", [3, 50])
def test_preceding_values_span_block_boundaries(rows, walk, count):
    result = walk.values_before(rows, ["at"], "value", count, "recent").collect()
    assert {(row.group, row.at): row.recent for row in result} == {
        (group, index): values[:index][::-1][:count]
        for group, values in SERIES_BY_GROUP.items()
        for index in range(len(values))
    }


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((299, leaf) for leaf in range(200, 240)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
    ]
    ignored_edges = [(5, 5), (6, None)]
    expected_components = [chain, [299, *range(200, 240)], [1, 2, 3]]
    result_df = connected_components(
        create_df(spark, edges + ignored_edges, "a BIGINT, b BIGINT"), "a", "b"
    )
    assert to_multiset(result_df) == to_multiset(
        (node, min(nodes)) for nodes in expected_components for node in nodes
    )
