"""Conversion of hash digests to integers that can be summed in aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import conv, substring

_WORDS = 4
_HEX_DIGITS_PER_WORD = 15


def split_digest(digest: str) -> list[Column]:
    """Split the first 240 bits of a hex-encoded SHA-256 column into four non-negative integers."""
    offsets = range(1, _WORDS * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
    return [
        conv(substring(digest, offset, _HEX_DIGITS_PER_WORD), 16, 10).cast("bigint")
        for offset in offsets
    ]
