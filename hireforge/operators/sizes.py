"""Table size measurement for deciding whether a broadcast is safe.

Sizes are measured from the data. The planner's estimates are based on compressed files, where a long
string repeated across a million rows takes almost no space.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hireforge.sources.scratch import ScratchFolder

BROADCAST_BYTES_CONF = "spark.hireforge.broadcastBytes"
"""Session config key for the maximum broadcast size, in uncompressed bytes."""

_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_SLOT_BYTES = 8


@dataclass(frozen=True)
class TableSize:
    """Uncompressed size in bytes of a table's key columns and of its full rows."""

    key_bytes: int
    row_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> TableSize:
        """Measure both sizes in a single pass over `df`."""
        return cls(*df.agg(*cls.aggregates(df, keys)).first())

    @staticmethod
    def aggregates(df: DataFrame, keys: Sequence[str]) -> list[Column]:
        """Return the `key_bytes` and `row_bytes` aggregate expressions, which a job can observe during a write."""
        schemas = {"key_bytes": df.select(*keys).schema, "row_bytes": df.schema}
        totals = {
            name: F.sum(_size_in_bytes(struct(*schema.names), schema))
            for name, schema in schemas.items()
        }
        return [coalesce(total, lit(0)).alias(name) for name, total in totals.items()]

    @classmethod
    def of_numbers(cls, row_count: int, key_columns: int, columns: int) -> TableSize:
        """Calculate both sizes for a table of fixed-width numeric columns with a known row count."""
        return cls(
            row_count * _SLOT_BYTES * (1 + key_columns),
            row_count * _SLOT_BYTES * (1 + columns),
        )


def materialize_with_size(
    df: DataFrame, keys: Sequence[str], scratch: ScratchFolder
) -> tuple[DataFrame, TableSize]:
    """Materialize `df` and measure its size during the write to avoid an extra pass."""
    observation = Observation()
    return scratch.materialize(
        df.observe(observation, *TableSize.aggregates(df, keys))
    ), TableSize(**observation.get)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or a negative value if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Compute the size as one fixed-width slot per value plus any variable-length data."""
    slot_bytes = lit(_SLOT_BYTES).cast("bigint")
    match data_type:
        case StructType():
            return sum(
                (
                    _size_in_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_bytes,
            )
        case StringType() | BinaryType():
            return coalesce(slot_bytes + octet_length(value), slot_bytes)
        case ArrayType(elementType=item_type):
            return coalesce(
                aggregate(
                    value,
                    slot_bytes,
                    lambda acc, item: acc + _size_in_bytes(item, item_type),
                ),
                slot_bytes,
            )
        case MapType(keyType=key_type, valueType=value_type):
            return _size_in_bytes(
                map_keys(value), ArrayType(key_type)
            ) + _size_in_bytes(map_values(value), ArrayType(value_type))
    return slot_bytes
