"""Name normalization for comparisons that ignore case and extra spaces."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)


def normalize_name(column: str) -> Column:
    """Trim, collapse repeated spaces and lowercase ASCII letters. Single-spaced and ASCII-only names use fast paths."""
    trimmed = trim(column)
    single_spaced = when(
        trimmed.contains("  "), regexp_replace(trimmed, " +", " ")
    ).otherwise(trimmed)
    is_ascii = length(column) == octet_length(column)
    return when(is_ascii, lower(single_spaced)).otherwise(
        translate(single_spaced, ascii_uppercase, ascii_lowercase)
    )
