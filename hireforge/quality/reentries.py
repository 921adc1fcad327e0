"""Entity resolution for hires entered under multiple ids, which duplicate key checks cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from hireforge.functions.casts import to_id
from hireforge.functions.names import normalize_name
from hireforge.operators.components import connected_components
from hireforge.operators.joins import lookup_join
from hireforge.sources.scratch import materialize

_MATCH_COLUMNS = ["name", "datetime"]


def find_reentry_clusters(bronze_hires: DataFrame) -> DataFrame:
    """Cluster ids whose records share a normalized name and hire time, including transitive matches.

    Returns id, cluster_id (the cluster's smallest id) and cluster_size for clusters of two or more. Each
    id is linked only to the smallest id with the same match key, avoiding a pairwise join on common keys.
    """
    records = bronze_hires.select(
        to_id("id").alias("id"), normalize_name("name").alias("name"), "datetime"
    )
    duplicate_match_keys = materialize(
        records.groupBy(_MATCH_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(
            (col("first_id") < col("last_id"))
            & (col("name") != "")
            & isnotnull("datetime")
        )
        .drop("last_id")
    )
    edges = lookup_join(records, duplicate_match_keys, _MATCH_COLUMNS, "inner")
    members = connected_components(edges, "id", "first_id").toDF("id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(members, cluster_sizes, ["cluster_id"], "inner").select(
        "id", "cluster_id", "cluster_size"
    )
