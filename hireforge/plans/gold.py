"""Gold stage: build the marts from silver and write them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from hireforge.feeds import DEPARTMENTS, HIRES, JOBS
from hireforge.marts import above_mean, details, quarters
from hireforge.marts.quarters import NAME_COLUMNS, REPORT_YEAR
from hireforge.operators.upsert import build_change_feed
from hireforge.plans.audit import Step, audited
from hireforge.plans.merge import merge
from hireforge.sources.scratch import materialize
from hireforge.sources.tables import Table, TableSpec
from hireforge.warehouse import BIGINT, DATE, INT, TEXT, Warehouse, columns

HIRES_BY_YEAR = TableSpec(
    "gold_employees_hired_by_year",
    columns(
        department=TEXT,
        jobs=TEXT,
        Q1=BIGINT,
        Q2=BIGINT,
        Q3=BIGINT,
        Q4=BIGINT,
        hire_year=INT,
    ),
    partition_column="hire_year",
)
HIRE_DETAILS = TableSpec(
    "gold_hire_details",
    columns(
        id=BIGINT,
        name=TEXT,
        hire_date=DATE,
        hire_year=INT,
        quarter=INT,
        department_id=BIGINT,
        department=TEXT,
        job_id=BIGINT,
        jobs=TEXT,
        hired_in=TEXT,
    ),
    # The year as a string, or 'undated'. Spark cannot overwrite the null partition of a numeric column.
    partition_column="hired_in",
)

_AHEAD_OF_SILVER_KEY = "ahead_of_silver"


class SilverTables(NamedTuple):
    """The names of the three silver tables that the marts are computed from."""

    hires: str
    departments: str
    jobs: str

    @classmethod
    def of(cls, warehouse: Warehouse) -> SilverTables:
        return cls(
            *(warehouse.silver(feed.name) for feed in (HIRES, DEPARTMENTS, JOBS))
        )

    def read(self, spark: SparkSession) -> list[DataFrame]:
        return [Table(spark, name).read() for name in self]


def load_gold(
    spark: SparkSession,
    silver: SilverTables,
    quarter_table: str,
    above_mean_table: str,
    task_name: str,
    log_table: str,
    *,
    year: int = REPORT_YEAR,
) -> int:
    """Overwrite both marts in one logged run and return their combined row count.

    If the quarter mart fails, the above-mean mart is skipped. If the latter fails, the quarter mart is not rolled back.
    """
    with audited(spark, task_name, log_table, Step.QUARTER_MART) as run:
        run.source_count = run.target_count = load_quarter_mart(
            spark, silver, quarter_table, year
        )

        run.step = Step.ABOVE_MEAN_MART
        run.target_count += load_above_mean_mart(
            spark, silver.hires, silver.departments, above_mean_table, year
        )
        run.source_count = run.target_count
    return run.target_count


def load_quarter_mart(
    spark: SparkSession, silver: SilverTables, gold_table: str, year: int = REPORT_YEAR
) -> int:
    """Overwrite the quarter mart, ordered by department and job."""
    return Table(spark, gold_table).replace(
        quarters.hires_by_quarter(*silver.read(spark), year).orderBy(*NAME_COLUMNS)
    )


def load_above_mean_mart(
    spark: SparkSession,
    hires_table: str,
    departments_table: str,
    gold_table: str,
    year: int = REPORT_YEAR,
) -> int:
    """Overwrite the above-mean mart, ordered by hire count descending."""
    hires_df = Table(spark, hires_table).read()
    departments_df = Table(spark, departments_table).read()
    mart_df = above_mean.departments_above_mean(hires_df, departments_df, year)
    return Table(spark, gold_table).replace(
        mart_df.orderBy(desc("hired"), "id", "department")
    )


def load_quarter_mart_years(
    spark: SparkSession,
    silver: SilverTables,
    gold_table: str,
    years: Sequence[int] | None = None,
) -> int:
    """Reload `years`, or all years, of a quarter mart that is partitioned by year. Other years are not touched."""
    gold = Table(spark, gold_table)
    mart_df = quarters.hires_by_year_and_quarter(*silver.read(spark), years)
    return gold.replace_partitions(
        mart_df, gold.partitions() if years is None else years
    )


def export_hire_details(
    spark: SparkSession, silver: SilverTables, export_table: str
) -> int:
    """Overwrite the Parquet export, partitioned by hire year with a separate partition for undated hires.

    There are few distinct years, so each task writes its own file per partition, avoiding a shuffle of the hires.
    """
    export = Table(spark, export_table)
    hired_in = coalesce(col("hire_year").cast(TEXT), lit("undated"))
    details_df = details.hire_details(*silver.read(spark)).withColumn(
        "hired_in", hired_in
    )
    return export.replace_partitions(details_df, export.partitions())


def merge_and_refresh_quarter_mart(
    spark: SparkSession,
    bronze_table: str,
    silver: SilverTables,
    gold_table: str,
    task_name: str,
    log_table: str,
    *,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Merge the latest hires batch and incrementally refresh a quarter mart that is in sync with silver.

    Only hires changed by the merge are aggregated. Returns the changed mart rows with their action.

    The mart is written before silver and records the pre-merge silver version. If the job is interrupted
    between the two writes, the next run recomputes the mart first to avoid applying the delta twice.
    """
    gold, hires_table = Table(spark, gold_table), Table(spark, silver.hires)
    changes_df = None

    def refresh_mart(source_df: DataFrame) -> None:
        nonlocal changes_df
        hires_df, departments_df, jobs_df = silver.read(spark)
        mart_df = gold.read()
        if gold.progress.get(_AHEAD_OF_SILVER_KEY) == hires_table.version:
            mart_df = materialize(
                quarters.hires_by_quarter(hires_df, departments_df, jobs_df, year)
            )
        sign = when(col("change") == "before", -1).otherwise(1)
        # The name column does not affect the counts, so drop it to avoid reading and comparing it.
        change_feed_df = build_change_feed(hires_df.drop("name"), source_df, HIRES.keys)
        delta_df = quarters.hires_by_quarter(
            change_feed_df, departments_df, jobs_df, year, sign
        )
        changes_df = materialize(quarters.compute_mart_changes(mart_df, delta_df))
        gold.replace(
            quarters.apply_mart_changes(mart_df, changes_df).orderBy(*NAME_COLUMNS),
            {_AHEAD_OF_SILVER_KEY: hires_table.version},
        )

    merge(
        spark,
        bronze_table,
        silver.hires,
        HIRES.name,
        task_name,
        log_table,
        before_write=refresh_mart,
    )
    return changes_df
