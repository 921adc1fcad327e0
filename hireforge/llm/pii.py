"""Detection and redaction of personally identifiable information (PII).

Regex patterns detect the emails, IP addresses, card numbers and phone numbers that can be validated. A semi-Markov CRF
adds entities that depend on token shape and context: spelled-out emails, national phone numbers, account numbers,
credentials, names following a title, street addresses and dates of birth.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from functools import cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hireforge.llm.arrays import sizes_to_bounds, runs
from hireforge.llm.batches import Columns, map_texts, map_text_column
from hireforge.llm.pii_examples import generate_synthetic_examples
from hireforge.llm.pii_features import (
    ANCHOR,
    FEATURE_BITS,
    MAX_ENTITY_TOKENS,
    TokenSequences,
    windows,
)
from hireforge.llm.pii_patterns import KINDS, Span, find_pattern_spans
from hireforge.llm.semi_crf import SemiCrf

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_EXAMPLES_PER_STEP = 100
_DEFAULT_EXAMPLES = 5000
_CHARACTERS_PER_STEP = 1 << 17


def train_span_model(
    examples: Iterable[tuple[str, list[Span]]], epochs: int = 3
) -> SemiCrf:
    """Train on annotated sentences. Spans must align with token boundaries and not exceed `MAX_ENTITY_TOKENS`."""
    batches, example_iter = [], iter(examples)
    while batch := list(islice(example_iter, _EXAMPLES_PER_STEP)):
        tokens = TokenSequences([(text, 0, len(text)) for text, _ in batch])
        gold_spans = []
        for (text, spans), start, end in zip(
            batch, tokens.bounds, tokens.bounds[1:], strict=False
        ):
            for span in spans:
                first = start + np.searchsorted(tokens.starts[start:end], span.start)
                last = start + np.searchsorted(tokens.ends[start:end], span.end)
                if not first <= last < min(first + MAX_ENTITY_TOKENS, end):
                    raise ValueError(
                        f"{text[span.start : span.end]!r} is no span that the model can find"
                    )
                gold_spans.append((first, last, span.kind + 1))
        batches.append((tokens, np.array(gold_spans, np.int64).reshape(-1, 3)))
    model = SemiCrf(len(KINDS) + 1, 1 << FEATURE_BITS, MAX_ENTITY_TOKENS)
    model.fit(batches, epochs)
    return model


@cache
def default_span_model() -> SemiCrf:
    """Return the default model, trained deterministically on synthetic sentences."""
    return train_span_model(generate_synthetic_examples(_DEFAULT_EXAMPLES))


def predict_spans(model: SemiCrf, texts: list[str]) -> list[list[Span]]:
    """Return the entity spans from the highest-scoring labelling of each text."""
    all_windows = [
        (text_idx, window)
        for text_idx, text in enumerate(texts)
        for window in windows(text)
    ]
    spans_by_text = [[] for _ in texts]
    for batch in runs(
        sizes_to_bounds([w.end - w.start for _, w in all_windows])[:-1]
        // _CHARACTERS_PER_STEP
    ):
        tokens = TokenSequences(
            [(texts[text_idx], w.start, w.end) for text_idx, w in all_windows[batch]]
        )
        for first, last, label in model.entities(tokens).tolist():
            text_idx, window = all_windows[
                batch.start + bisect_right(tokens.bounds, first) - 1
            ]
            span = Span(int(tokens.starts[first]), label - 1, int(tokens.ends[last]))
            if span.start in window.core:
                spans_by_text[text_idx].append(span)
    return spans_by_text


def find_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Return (doc_id, spans) for every row, including duplicates and rows with a null doc_id.

    Each span is (kind, start, end, by_pattern), with code point offsets, sorted by start and kind. All pattern matches
    are kept, and model predictions are added unless a match already covers them. Null or empty text has no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model or default_span_model()
    )

    def detect_batch(texts: list[bytes]) -> Columns:
        results = _detect_spans(broadcast_model.value, texts)
        return [
            [
                [
                    (KINDS[span.kind], span.start, span.end, by_pattern)
                    for span, by_pattern in row
                ]
                for row in results
            ]
        ]

    return map_texts(docs, detect_batch, _SPANS_SCHEMA)


def redact_personal_data(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans are merged into one placeholder that uses the earliest span's kind. Null text stays null.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        model or default_span_model()
    )

    def redact_batch(texts: list[bytes]) -> pa.Array:
        rows = zip(texts, _detect_spans(broadcast_model.value, texts), strict=True)
        return pa.array(
            [
                _redact_text(text.decode(), spans) if spans else None
                for text, spans in rows
            ],
            pa.string(),
        )

    redacted_col = map_text_column(docs.sparkSession, redact_batch, "string")
    return docs.withColumn("text", coalesce(redacted_col, "text"))


def _detect_spans(model: SemiCrf, texts: list[bytes]) -> list[list[tuple[Span, bool]]]:
    """Return the sorted (span, by_pattern) pairs for each text."""
    column = pa.array(texts, pa.large_binary()).view(pa.large_string())
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(column, ANCHOR)
    ).to_pylist()
    decoded = [texts[row].decode() for row in candidate_rows]
    spans_by_text = [[] for _ in texts]
    for row, text, predictions in zip(
        candidate_rows, decoded, predict_spans(model, decoded), strict=True
    ):
        matches = find_pattern_spans(text)
        starts, max_ends = [span.start for span in matches], [
            0,
            *accumulate((span.end for span in matches), max),
        ]
        model_spans = [
            span
            for span in predictions
            if span.end > max_ends[bisect_right(starts, span.start)]
        ]
        spans_by_text[row] = sorted(
            [
                *((span, True) for span in matches),
                *((span, False) for span in model_spans),
            ]
        )
    return spans_by_text


def _redact_text(text: str, spans: list[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for span, _ in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{KINDS[span.kind].upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
