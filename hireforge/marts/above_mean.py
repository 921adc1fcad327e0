"""Compare departments against the mean number of hires per department.

Only hires with a non-null job id are counted. The mean is taken over the department ids in the hires table,
so null and unknown ids form groups too, while departments with no hires in the year are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from hireforge.functions.casts import hire_date, hired_in
from hireforge.marts.quarters import REPORT_YEAR, lookup_weights
from hireforge.sources.scratch import materialize


def departments_above_mean(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return (id, department, hired) for departments whose all-time hires exceed the mean for `year` alone."""
    return _filter_above_mean(hires, departments, year).drop("mean_hires")


def departments_above_mean_in_year(
    hires: DataFrame, departments: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Return departments whose hires in `year` exceed that year's mean, which is included as `mean_hires`."""
    return _filter_above_mean(hires.filter(hired_in(year)), departments, year)


def mean_hires_by_year(hires: DataFrame) -> DataFrame:
    """Compute each year's mean hires per department group and the number of groups above it."""
    group_sizes = (
        _drop_null_jobs(hires)
        .groupBy(F.year(hire_date()).alias("hire_year"), "department_id")
        .count()
    )
    # n hires yield fewer than sqrt(2n) distinct group sizes, which keeps the window partitions small.
    histogram = group_sizes.groupBy("hire_year", col("count").alias("size")).agg(
        count("*").alias("groups")
    )
    window = Window.partitionBy("hire_year")
    totals = histogram.filter(col("hire_year").isNotNull()).withColumns(
        {
            "department_groups": F.sum("groups").over(window),
            "hires": F.sum(col("size") * col("groups")).over(window),
        }
    )
    return (
        totals.withColumn("mean_hires", col("hires") / col("department_groups"))
        .groupBy("hire_year", "department_groups", "hires", "mean_hires")
        .agg(
            F.sum(
                when(col("size") > col("mean_hires"), col("groups")).otherwise(0)
            ).alias("groups_above")
        )
    )


def _filter_above_mean(
    hires: DataFrame, departments: DataFrame, year: int
) -> DataFrame:
    # Both sides of the comparison use these counts, so materialize them to scan the hires only once.
    counts = materialize(
        _drop_null_jobs(hires)
        .groupBy("department_id")
        .agg(count("*").alias("hires"), count_if(hired_in(year)).alias("hires_in_year"))
    )
    mean = counts.filter(col("hires_in_year") > 0).agg(avg("hires_in_year")).scalar()
    department_totals = counts.join(
        lookup_weights(departments, "department_id", "department"), "department_id"
    ).select(
        col("department_id").alias("id"),
        "department",
        (col("hires") * col("department_id_rows")).alias("hired"),
        mean.alias("mean_hires"),
    )
    return department_totals.filter(col("hired") > col("mean_hires"))


def _drop_null_jobs(hires: DataFrame) -> DataFrame:
    return hires.filter(col("job_id").isNotNull())
