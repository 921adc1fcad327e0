"""Parse the string-typed check results table into numeric metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    forall,
    lit,
    regexp_extract_all,
    split,
    substring_index,
    when,
)

# `results` looks like {'a': 1, 'b': {'bronze': 2, 'silver': 3}}. A JSON parser would also accept other formats
# and collapse duplicate keys, so the grammar is defined explicitly here.
_KEY_PATTERN = r"'\w++' *+: *+"
_COUNT_PATTERN = r"-?[0-9]++"
_DICT_TEMPLATE = r"\{{ *+(?:{item} *+(?:, *+{item} *+)*+)?\}}"
_INNER_DICT_PATTERN = _DICT_TEMPLATE.format(item=_KEY_PATTERN + _COUNT_PATTERN)
_RESULTS_PATTERN = (
    r"\A *+"
    + _DICT_TEMPLATE.format(
        item=f"{_KEY_PATTERN}(?:{_COUNT_PATTERN}|{_INNER_DICT_PATTERN})"
    )
    + r" *+\z"
)
_ITEM_WITH_COUNTS_PATTERN = rf"{_KEY_PATTERN}(?:{_COUNT_PATTERN}|\{{ *+'[^}}]*+)"
_LONG_COUNT_PATTERN = r": *+(-?[0-9]{19,}+)"
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_check_results(check_results: DataFrame) -> DataFrame:
    """Return one typed row per count in each check result, joining nested keys with a dot.

    A check whose results are malformed or contain no counts yields one row with null metric and value.
    """
    test_time = col("time_of_test")
    conclusion = col("conclusion")
    results = col("results")
    long_counts = regexp_extract_all(results, lit(_LONG_COUNT_PATTERN))
    is_valid = results.rlike(_RESULTS_PATTERN) & forall(
        long_counts, lambda count: count.try_cast("bigint").isNotNull()
    )
    items = check_results.select(
        "name_of_test",
        when(
            test_time.rlike(_TIMESTAMP_PATTERN), test_time.try_cast("timestamp_ntz")
        ).alias("tested_at"),
        when(conclusion.isin("True", "False"), conclusion == "True").alias("passed"),
        when(
            is_valid, regexp_extract_all(results, lit(_ITEM_WITH_COUNTS_PATTERN), 0)
        ).alias("item"),
    ).withColumn("item", explode_outer("item"))

    item, metric_entry = col("item"), col("count")
    metrics = items.withColumn(
        "count", explode_outer(split(substring_index(item, "{", -1), ","))
    )
    metric_prefix = when(
        item.contains("{"), concat(_extract_first_key(item), lit("."))
    ).otherwise("")
    return metrics.select(
        "name_of_test",
        "tested_at",
        "passed",
        concat(metric_prefix, _extract_first_key(metric_entry)).alias("metric"),
        substring_index(metric_entry, ":", -1).try_cast("bigint").alias("value"),
    )


def _extract_first_key(text: Column) -> Column:
    return substring_index(substring_index(text, "'", 2), "'", -1)
