"""Text quality rules based on word statistics and compression ratio thresholds.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetitive text, and a much
higher one indicates encoded or random data. Fixed-size chunks are checked as well as the full text, because a
document that is half filler and half noise has a normal ratio overall.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import whitespace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hireforge.llm.arrays import (
    sizes_to_bounds,
    is_duplicated,
    mix64,
    segment_ids,
    segment_sums,
)
from hireforge.llm.batches import Columns, map_texts, map_text_column
from hireforge.llm.words import CASE_SENSITIVE, Words

# (length in bytes, min ratio, max ratio) for prose, where the ratio is compressed size over raw size.
# The limits allow for scripts with two or three bytes per character.
PROSE_RATIO_LIMITS = (
    (64, 0.45, 1.00),
    (128, 0.42, 1.00),
    (256, 0.36, 0.95),
    (512, 0.30, 0.82),
    (1024, 0.25, 0.74),
    (4096, 0.19, 0.65),
    (16384, 0.15, 0.59),
    (65536, 0.13, 0.56),
    (1048576, 0.10, 0.55),
)

_MIN_WORDS = 10
_REPEAT_WINDOW = 5
_MAX_REPEAT_PERCENT = 20
_SYMBOLS = b"#*$%&|<>"
_NON_WORD_BYTES = whitespace.encode() + bytes(range(0x80, 0xC0))

_REPORT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, ratio double, n_chunks long, n_stray_chunks long, reason string
"""


@dataclass(frozen=True)
class CompressionThresholds:
    """Allowed compression ratios by text length, and the maximum fraction of outlier chunks per document."""

    limits: tuple[tuple[int, float, float], ...] = PROSE_RATIO_LIMITS
    chunk_bytes: int = 2048
    most_stray_share: float = 0.3
    level: int = 3

    def at(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum ratios for the given text sizes, interpolated over log size."""
        reference_sizes, min_ratios, max_ratios = np.transpose(self.limits)
        log_sizes = np.log(np.maximum(sizes, 1)), np.log(reference_sizes)
        return np.interp(*log_sizes, min_ratios), np.interp(*log_sizes, max_ratios)

    def chunks(self, text: bytes) -> list[memoryview]:
        """Split text into equal-size chunks. The last two may overlap, and a text of at most `chunk_bytes` has none."""
        size = self.chunk_bytes
        last_start = len(text) - self.chunk_bytes
        return (
            [
                memoryview(text)[start : start + size]
                for start in (*range(0, last_start, size), last_start)
            ]
            if last_start > 0
            else []
        )


def evaluate_quality(
    docs: DataFrame, thresholds: CompressionThresholds = CompressionThresholds()
) -> DataFrame:
    """Return quality metrics and a pass/fail result for every row of `docs`, including duplicates and null ids.

    - `n_words`, `word_chars`: the number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: the number of characters from `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by 5-grams that occur more than once in the text.
    - `base_failed`: whether there are fewer than ten words, or more than 20% of them are in repeated 5-grams.
    - `ratio`, `n_chunks`, `n_stray_chunks`: the zstandard ratio (capped at 1), chunk count and outlier chunk count.
    - `kept`, `reason`: whether the text passed, and otherwise the first rule it failed.

    A null or empty text has no words and is rejected.
    """
    return map_texts(docs, partial(_build_report, thresholds), _REPORT_SCHEMA)


def drop_low_quality(
    docs: DataFrame, thresholds: CompressionThresholds = CompressionThresholds()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns, in a single pass without a join."""
    return docs.filter(
        map_text_column(
            docs.sparkSession,
            lambda texts: pa.array(_QualityResults(thresholds, texts).kept),
            "boolean",
        )
    )


class _QualityResults:
    """Quality metrics and pass/fail results for a batch of texts."""

    def __init__(self, thresholds: CompressionThresholds, texts: list[bytes]) -> None:
        words = Words(texts, CASE_SENSITIVE)
        self.n_words = words.counts
        self.n_repeat_words = _count_repeated_words(words)

        chunks = [thresholds.chunks(text) for text in texts]
        self.ratio = _compression_ratios(thresholds, texts)
        chunk_ratio = _compression_ratios(
            thresholds, [chunk for text_chunks in chunks for chunk in text_chunks]
        )
        is_outlier = chunk_ratio != chunk_ratio.clip(
            *thresholds.at(thresholds.chunk_bytes)
        )
        self.n_chunks = np.array([len(text_chunks) for text_chunks in chunks], np.int64)
        self.n_stray_chunks = segment_sums(is_outlier, sizes_to_bounds(self.n_chunks))

        min_ratios, max_ratios = thresholds.at(np.array([len(text) for text in texts]))
        rules = {
            "few_words": self.n_words < _MIN_WORDS,
            "repeated_words": 100 * self.n_repeat_words
            > _MAX_REPEAT_PERCENT * self.n_words,
            "repetitive": self.ratio < min_ratios,
            "incompressible": self.ratio > max_ratios,
            "stray_chunks": self.n_stray_chunks
            > thresholds.most_stray_share * self.n_chunks,
        }
        self.base_failed = rules["few_words"] | rules["repeated_words"]
        self.reason = np.select(list(rules.values()), list(rules), "")
        self.kept = self.reason == ""


def _build_report(thresholds: CompressionThresholds, texts: list[bytes]) -> Columns:
    results = _QualityResults(thresholds, texts)
    return (
        results.n_words,
        [len(text.translate(None, _NON_WORD_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        results.n_repeat_words,
        results.base_failed,
        results.kept,
        results.ratio,
        results.n_chunks,
        results.n_stray_chunks,
        pa.array(results.reason, mask=results.kept),
    )


def _compression_ratios(
    thresholds: CompressionThresholds, texts: list[bytes] | list[memoryview]
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=thresholds.level, write_content_size=False
    ).compress
    return np.array([len(compress(text)) / max(len(text), 1) for text in texts]).clip(
        max=1.0
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(range(_REPEAT_WINDOW))
    repeated_starts = starts[
        is_duplicated(hashes ^ mix64(segment_ids(words.bounds)[starts]))
    ]
    is_repeated = np.zeros(len(words), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)
