"""Validation and repair of raw CSV lines.

The input is a DataFrame of (file_name, landed_at, line_no, line).
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    left,
    length,
    lit,
    regexp_count,
    repeat,
    replace,
    struct,
    when,
)

from hireforge.feeds import Feed
from hireforge.functions.csv_lines import (
    has_unclosed_quote,
    field_count,
    parse_csv_lines,
)
from hireforge.operators.conform import lost_by_cast
from hireforge.operators.joins import lookup_join
from hireforge.sources.scratch import materialize

_LINE_KEY = ["file_name", "landed_at", "line_no"]


def validate_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse non-blank lines and add `field_count` and the first matching rejection `reason` (null if valid).

    The reasons are 'field_count' (too few or too many fields), 'header' (a header row) and 'bad_id'
    (a key that is empty or cannot be cast to its type).
    """
    parsed_df = parse_csv_lines(lines_df, feed.file_schema).withColumn(
        "field_count", field_count(col("line"))
    )
    is_header = reduce(and_, (col(name) == name for name in feed.columns))
    has_invalid_key = reduce(
        or_, (isnull(key) | lost_by_cast(feed.silver_schema[key]) for key in feed.keys)
    )
    has_wrong_field_count = col("field_count") != len(feed.columns)
    reason = (
        when(has_wrong_field_count, "field_count")
        .when(is_header, "header")
        .when(has_invalid_key, "bad_id")
    )
    return parsed_df.withColumn("reason", reason)


def repair_malformed_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Recover valid records from lines with the wrong field count, without guessing any values.

    `mend` names the first applicable repair: 'rejoined' (a quoted field continues on the next line; the line
    break is preserved), 'semicolons' (the line is semicolon-delimited and commas are literal) or 'trailing_commas'
    (all extra fields are empty). Each record includes its source file and starting line number.
    """
    line = col("line")
    extra_field_count = col("surplus")
    field_counts_df = lines_df.select(
        *_LINE_KEY, line, (field_count(line) - len(feed.columns)).alias("surplus")
    )
    malformed_df = materialize(field_counts_df.filter(extra_field_count != 0))
    shifted_df = lines_df.withColumn("line_no", col("line_no") - 1).select(
        *_LINE_KEY, line.alias("next_line")
    )
    next_lines_df = lookup_join(
        shifted_df,
        malformed_df.filter(has_unclosed_quote(line)),
        _LINE_KEY,
        "left_semi",
    )
    is_semicolon_delimited = ~line.contains('"') & (
        regexp_count(line, lit(";")) == len(feed.columns) - 1
    )
    requoted_line = replace(replace(line, lit("\\"), lit("\\\\")), lit(";"), lit('","'))
    repair_rules = {
        "rejoined": (has_unclosed_quote(line), concat(line, lit("\n"), "next_line")),
        "semicolons": (
            is_semicolon_delimited,
            concat(lit('"'), requoted_line, lit('"')),
        ),
        "trailing_commas": (
            line.endswith(repeat(lit(","), extra_field_count)),
            left(line, length(line) - extra_field_count),
        ),
    }
    candidate_repairs = (
        when(condition, struct(lit(name).alias("mend"), repaired_line.alias("line")))
        for name, (condition, repaired_line) in repair_rules.items()
    )
    repaired_df = malformed_df.join(next_lines_df, _LINE_KEY, "left").select(
        *_LINE_KEY, inline(array(coalesce(*candidate_repairs)))
    )
    return (
        validate_lines(repaired_df, feed)
        .filter(isnull("reason"))
        .select(*_LINE_KEY, "mend", *feed.columns)
    )
