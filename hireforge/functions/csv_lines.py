"""Column expressions for parsing single CSV lines. All jobs read their files with these, so parsing is consistent.

Fields are comma-delimited. If a field starts with a double quote, commas are literal until the closing quote or the end
of the line. Inside quotes, a backslash escapes a quote or a backslash. A line may have any number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from hireforge.functions.once import evaluate_once

_NOT_BLANK = r"[^\x00-\x20\x7f]"

# Possessive quantifiers prevent the regex engine from recursing on long fields.
_WITHIN_QUOTES = r'(?:[^"\\]++|\\.?)*+'
_QUOTED_PART = rf'(?s)(?<![^,])"{_WITHIN_QUOTES}"?'
_COMMA_AND_FIELD = rf'(?s),((?:"{_WITHIN_QUOTES})?[^,]*+)'
_WHOLLY_QUOTED = rf'(?s)\A"({_WITHIN_QUOTES})"?\z'


def is_non_blank(line: Column) -> Column:
    """Return whether a line contains anything other than ASCII spaces and control characters."""
    return line.rlike(_NOT_BLANK)


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_PART, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the last field has an unclosed quote, in which case appending a comma does not add a field."""
    return field_count(concat(line, lit(","))) == field_count(line)


def parse_csv_lines(
    lines: DataFrame, schema: StructType, line_column: str = "line"
) -> DataFrame:
    """Drop blank lines and parse the rest, adding one string column per field of `schema`.

    Empty and missing fields become null, and extra fields are dropped. A field with text after its closing quote keeps
    its quotes.
    """
    line = col(line_column)
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_AND_FIELD)
    )
    fields = when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, ",", len(schema) + 1)
    )
    parsed = lines.filter(is_non_blank(line)).withColumn(
        "_fields", evaluate_once(fields)
    )
    values = (
        _unquote(get("_fields", position)).alias(name)
        for position, name in enumerate(schema.names)
    )
    return parsed.select(*lines.columns, *values)


def _unquote(field: Column) -> Column:
    unescaped = regexp_replace(
        regexp_replace(field, _WHOLLY_QUOTED, "$1"), r'\\(["\\])', "$1"
    )
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
