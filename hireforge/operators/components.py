"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

See "Connected Components in MapReduce and Beyond" (2014). The number of steps is logarithmic in the
longest path length, the edge count never increases, and adjacency lists are never collected.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from hireforge.operators.joins import lookup_join
from hireforge.operators.sizes import TableSize
from hireforge.sources.scratch import ScratchFolder


class _Edges(NamedTuple):
    """Checkpointed edges from a `high` to a `low` node, and whether the step that produced them changed any."""

    rows: DataFrame
    row_count: int
    moved: bool


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return (node, component) for each node connected to another. The component id is its smallest node id.

    Node ids must be numeric. Each step is checkpointed to shared storage, replacing the previous checkpoint,
    so losing an executor recomputes at most one step.
    """
    folders: list[ScratchFolder] = []

    def checkpoint(df: DataFrame) -> _Edges:
        observation = Observation()
        observed = df.observe(
            observation, count("*").alias("edges"), count_if("moved").alias("moved")
        )
        folders.append(ScratchFolder(pairs.sparkSession))
        materialized = folders[-1].materialize(observed.drop("moved"))
        if len(folders) > 1:
            folders.pop(0).folder.remove()
        return _Edges(
            materialized, observation.get["edges"], observation.get["moved"] > 0
        )

    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges = checkpoint(
        pairs.filter(col(src) != col(dst))
        .select(*endpoints, lit(True).alias("moved"))
        .distinct()
    )
    while (edges := checkpoint(_small_star(edges))).moved:
        edges = checkpoint(_large_star(edges))
    # Every node now has at most one smaller neighbour, so it only remains to flatten the trees.
    while (edges := checkpoint(_large_star(edges))).moved:
        continue

    members = edges.rows.toDF("node", "component")
    return members.unionByName(
        members.select("component").distinct().withColumn("node", col("component"))
    )


def _large_star(edges: _Edges) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    return _with_min_neighbour(edges, "low").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: _Edges) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    moved = col("low") != col("smallest")
    endpoints = when(moved, col("low")).otherwise(col("high")).alias("high"), col(
        "smallest"
    ).alias("low")
    return (
        _with_min_neighbour(edges, "high")
        .groupBy(*endpoints)
        .agg(F.max(moved).alias("moved"))
    )


def _with_min_neighbour(edges: _Edges, endpoint: str) -> DataFrame:
    min_neighbours = (
        edges.rows.groupBy("high").agg(F.min("low")).toDF(endpoint, "smallest")
    )
    size_upper_bound = TableSize.of_numbers(edges.row_count, key_columns=1, columns=2)
    return lookup_join(edges.rows, min_neighbours, [endpoint], size=size_upper_bound)
