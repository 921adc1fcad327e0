"""Value-level data quality checks that report issues to be corrected at the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructField, StructType

from hireforge.feeds import BATCH_COLUMN, Feed
from hireforge.functions.casts import hire_date, to_id
from hireforge.functions.names import normalize_name
from hireforge.operators.combine import union_by_name
from hireforge.operators.conform import lost_by_cast, cast_bronze_batches
from hireforge.operators.counts import count_row_occurrences
from hireforge.operators.dedup import repeated_keys
from hireforge.operators.joins import lookup_join
from hireforge.quality.parity import min_max_aggregates, concat_matching_names
from hireforge.sources.scratch import materialize

FAULT_COUNT_COLUMNS = (
    "row_count",
    "bad_ids",
    "undated",
    "bad_departments",
    "bad_jobs",
    "clean_rows",
)


def find_cast_failures(bronze: DataFrame, target_schema: StructType) -> DataFrame:
    """Return one row for each raw value that casting to `target_schema` would silently turn into null."""

    def build_failure_struct(field: StructField) -> Column:
        failure = struct(
            lit(field.name).alias("column_name"), col(field.name).alias("raw_value")
        )
        return when(lost_by_cast(field), failure)

    exploded = bronze.select(
        BATCH_COLUMN,
        col("id").alias("raw_id"),
        explode(array(*map(build_failure_struct, target_schema))).alias("lost"),
    )
    return exploded.filter(isnotnull("lost")).select(BATCH_COLUMN, "raw_id", "lost.*")


def find_key_collisions(bronze: DataFrame) -> DataFrame:
    """Find distinct raw ids in bronze, such as '7' and '007', that cast to the same silver key."""
    raw_id_counts = (
        bronze.groupBy(col("id").alias("spelling"))
        .count()
        .withColumn("id", to_id("spelling"))
    )
    grouped_by_id = raw_id_counts.dropna(subset="id").groupBy("id")
    return grouped_by_id.agg(
        count("*").alias("spellings"),
        F.sum("count").alias("row_count"),
        F.min("spelling").alias("first_spelling"),
        F.max("spelling").alias("last_spelling"),
    ).filter(col("spellings") > 1)


def find_conflicting_versions(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Find keys with conflicting rows within a batch, where deduplication would lose information.

    Keys are counted first so that only rows with duplicate keys are compared.
    """
    typed = cast_bronze_batches(bronze, feed)
    batch_keys = [BATCH_COLUMN, *feed.keys]
    duplicate_key_rows = lookup_join(
        typed, materialize(repeated_keys(typed, batch_keys)), batch_keys, "left_semi"
    )
    versions = duplicate_key_rows.groupBy(typed.columns).agg(
        count("*").alias("_copies")
    )
    key_stats = versions.groupBy(batch_keys).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("versions"),
        *min_max_aggregates(feed.values),
    )
    differing_columns = concat_matching_names(
        {name: col(f"min_{name}") != col(f"max_{name}") for name in feed.values}
    )
    return key_stats.filter(col("versions") > 1).select(
        BATCH_COLUMN,
        *feed.keys,
        "row_count",
        "versions",
        differing_columns.alias("differing_columns"),
    )


def find_orphan_references(
    hires: DataFrame,
    silver_lookups: Mapping[str, DataFrame],
    bronze_lookups: Mapping[str, DataFrame],
) -> DataFrame:
    """Find foreign keys missing from the silver lookups, with the first bronze lookup batch containing each, if any.

    Both mappings map a foreign key column of `hires` to the lookup table it references.
    """
    join_keys = ["column_name", "missing_id"]
    references = hires.unpivot("id", list(silver_lookups), *join_keys).dropna(
        subset="missing_id"
    )
    silver_ids = union_by_name(
        lookup.select(lit(name), "id").toDF(*join_keys)
        for name, lookup in silver_lookups.items()
    )
    bronze_ids = union_by_name(
        lookup.select(lit(name), to_id("id"), BATCH_COLUMN).toDF(
            *join_keys, BATCH_COLUMN
        )
        for name, lookup in bronze_lookups.items()
    )
    orphans = (
        lookup_join(references, silver_ids.distinct(), join_keys, "left_anti")
        .groupBy(join_keys)
        .agg(count("*").alias("row_count"), count_distinct("id").alias("employees"))
    )
    return orphans.join(
        bronze_ids.groupBy(join_keys).agg(F.min(BATCH_COLUMN).alias("in_bronze_since")),
        join_keys,
        "left",
    )


def find_duplicate_names(
    lookup: DataFrame, hires: DataFrame, id_column: str
) -> DataFrame:
    """Find silver lookup entries that share a name with another id, ignoring case and spacing.

    The quarterly mart groups by exact name, so it combines ids with identical names and shows variants as
    near-duplicate rows. The `hires` output column counts the hires whose `id_column` references the entry.
    """
    entries = (
        lookup.toDF("id", "label")
        .dropna()
        .distinct()
        .withColumn("folded_label", normalize_name("label"))
    )
    name_counts = entries.groupBy("folded_label").agg(
        count_distinct("id").alias("ids"), count_distinct("label").alias("spellings")
    )
    duplicates = lookup_join(
        entries, name_counts.filter(col("ids") > 1), ["folded_label"], "inner"
    )
    with_hire_counts = duplicates.join(
        hires.groupBy(col(id_column).alias("id")).count(), "id", "left"
    )
    return with_hire_counts.select(
        *entries.columns, "ids", "spellings", coalesce("count", lit(0)).alias("hires")
    )


def profile_batches(bronze: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute row count, null statistics, exact distinct count and maximum length per column and batch."""

    def profile_column(name: str) -> DataFrame:
        value_counts = count_row_occurrences(
            bronze.select(BATCH_COLUMN, col(name).alias("value"))
        )
        return value_counts.groupBy(BATCH_COLUMN).agg(
            lit(name).alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count")).otherwise(0)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )

    profile = union_by_name(map(profile_column, column_names))
    with_null_share = profile.withColumn(
        "null_share", col("null_count") / col("row_count")
    )
    # Each window partition holds only one row per batch.
    batch_window = Window.partitionBy("column_name").orderBy(BATCH_COLUMN)
    return with_null_share.withColumn(
        "prior_null_share", lag("null_share").over(batch_window)
    )


def compute_daily_faults(
    bronze_hires: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count valid hires and those with an invalid id, date, department or job, per ingest day.

    Hires are aggregated before the lookup joins so that large departments do not cause join skew.
    """
    group_counts = bronze_hires.groupBy(
        to_date(BATCH_COLUMN).alias("ingest_day"),
        to_id("id").isNull().alias("bad_ids"),
        hire_date().isNull().alias("undated"),
        to_id("department_id").alias("department_id"),
        to_id("job_id").alias("job_id"),
    ).count()
    for lookup, id_column, flag_column in (
        (departments, "department_id", "bad_departments"),
        (jobs, "job_id", "bad_jobs"),
    ):
        valid_ids = lookup.select(
            col("id").alias(id_column), lit(False).alias(flag_column)
        ).distinct()
        group_counts = group_counts.join(valid_ids, id_column, "left").fillna(
            True, flag_column
        )
    is_invalid = (
        col("bad_ids") | col("undated") | col("bad_departments") | col("bad_jobs")
    )
    flagged = group_counts.withColumns(
        {"row_count": lit(True), "clean_rows": ~is_invalid}
    )
    return flagged.groupBy("ingest_day").agg(
        *(
            F.sum(when(col(name), col("count")).otherwise(0)).alias(name)
            for name in FAULT_COUNT_COLUMNS
        )
    )
