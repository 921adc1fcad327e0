"""Filter out documents by ID, regardless of their other columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from hireforge.operators.joins import lookup_join


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in the materialized `ids_df`, using a null-safe anti join."""
    temp_columns = [f"column_{i}" for i in range(len(docs.columns))]
    keyed_df = docs.select(struct("doc_id"), "*").toDF("key", *temp_columns)
    filtered_df = lookup_join(
        keyed_df, ids_df.select(struct("doc_id").alias("key")), ["key"], "left_anti"
    )
    return filtered_df.select(temp_columns).toDF(*docs.columns)
