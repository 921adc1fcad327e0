"""Small DataFrames built from Python values, such as a log entry or data quality check results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    """Build a single-partition DataFrame from a literal. Unlike `createDataFrame`, it needs no Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))
