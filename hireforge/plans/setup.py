"""Warehouse setup for a pipeline run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, element_at, inline, lit, struct

from hireforge.feeds import Feed
from hireforge.operators.combine import union_by_name
from hireforge.sources.tables import Table
from hireforge.warehouse import CHECK_RESULTS, Warehouse, core_table_specs


def create_tables(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create any missing core tables, preserving existing data under the warehouse root."""
    for spec in core_table_specs(warehouse.feeds):
        warehouse.create(spark, spec)


def set_up(spark: SparkSession, warehouse: Warehouse) -> None:
    """Create missing tables and truncate the check results so they reflect only the upcoming run."""
    create_tables(spark, warehouse)
    Table(spark, warehouse.name(CHECK_RESULTS)).truncate()


def add_declared_columns(
    spark: SparkSession, feed: Feed, bronze_table: str, silver_table: str
) -> None:
    """Add any declared columns missing from a feed's tables. New columns are null for existing rows.

    This is a catalog-only change: no files are read or rewritten, and lines without the new fields stay valid.
    """
    for table_name, schema in (
        (bronze_table, feed.file_schema),
        (silver_table, feed.silver_schema),
    ):
        table = Table(spark, table_name)
        for field in schema:
            table.add_column(field.name, field.dataType.simpleString())


def describe_tables(spark: SparkSession, table_names: Iterable[str]) -> DataFrame:
    """Return one row per table column with its catalog metadata, its null count and the table's row count."""
    return union_by_name(_describe(Table(spark, name)) for name in table_names)


def _describe(table: Table) -> DataFrame:
    table.spark.catalog.refreshTable(table.name)
    df = table.spark.table(table.name)
    column_metadata = [
        struct(
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.name == table.partition_column).alias("is_partition"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    table_name = lit(table.name.rpartition(".")[2]).alias("table_name")
    counts_df = df.agg(
        count("*").alias("row_count"), array(*map(count, df.columns)).alias("values")
    )
    columns_df = counts_df.select(table_name, inline(array(*column_metadata)), "*")
    return columns_df.withColumn(
        "null_count", col("row_count") - element_at("values", col("ordinal"))
    ).drop("values")
