"""Safe casts for raw string columns. Invalid values become null regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, when
from pyspark.sql.types import DataType, DateType, IntegerType, LongType

# Spark's built-in cast also accepts signed and longer years, which would parse the spreadsheet serial date
# 44197 as a date in the year 44197.
_FOUR_DIGIT_YEAR = r"^[\x00-\x20\x7f]*+[0-9]{4}(?![0-9])"


def cast_to_type(column: str, data_type: DataType) -> Column:
    """Cast a string column to `data_type`, returning null for invalid values."""
    match data_type:
        case LongType():
            return to_id(column)
        case IntegerType():
            long_value = to_id(column)
            return when(long_value.between(-(2**31), 2**31 - 1), long_value).cast(
                data_type
            )
        case DateType():
            return to_date(column)
    return col(column).try_cast(data_type)


def to_id(column: str) -> Column:
    """Parse a column as BIGINT: ' 7 ', '+7' and '007' become 7, while '7.0' and 'E7' become null."""
    text = col(column).cast("string")
    # A failed cast throws an expensive exception inside Spark, so rule out words and decimals first. Every valid
    # leading character of an integer sorts before the colon, except for the DEL control character.
    may_be_integer = ((text < ":") | text.startswith("\x7f")) & ~text.contains(".")
    return when(may_be_integer, text.try_cast("bigint"))


def to_date(column: str) -> Column:
    """Parse the leading yyyy[-M[-d]] date of a string. A time or time zone after the day never shifts the date."""
    text = col(column)
    # Fast path: skip the regex for the standard format, which has a leading digit and a dash at position 5.
    is_standard_format = (text >= "0") & (text < ":") & (substring(text, 5, 1) == "-")
    return when(
        is_standard_format | text.rlike(_FOUR_DIGIT_YEAR), text.try_cast("date")
    )


def hire_date() -> Column:
    """Parse the hire date from `datetime`, which is stored as a string in both bronze and silver."""
    return to_date("datetime")


def hired_in(year: int) -> Column:
    """Return whether the hire date falls in `year`.

    The substring predicate is logically redundant, but it can be pushed down to Parquet and
    avoids date parsing for most rows from other years.
    """
    return col("datetime").contains(f"{year:04d}") & (F.year(hire_date()) == year)
