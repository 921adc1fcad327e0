"""Tests for PII detection and redaction. All names, numbers and credentials are synthetic."""

from __future__ import annotations

import re
import time
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from hireforge.llm.pii import (
    default_span_model,
    find_personal_data,
    predict_spans,
    redact_personal_data,
)
from hireforge.llm.pii_examples import generate_synthetic_examples
from hireforge.llm.pii_patterns import KINDS, find_pattern_spans
from hireforge.llm.semi_crf import CandidateSpans, SemiCrf
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from tests.support.frames import to_multiset

CARD_NUMBER = "4111 1111 1111 1111"


def reference_spans(text):
    """Find PII spans with unoptimized regexes, as a reference implementation."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (match.start(), kind, match.end())
        for kind, match, is_valid in matches
        if is_valid(match[0])
    )


TEXT_FRAGMENTS = [
    *"01.@- +(a_é😀\n",
    "255",
    "256",
    "0007",
    "a@b.c",
    "1.2.3",
    "0000",
    "000000",
    "+49 30",
    CARD_NUMBER,
]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=40
    ).map("".join)
)
def test_optimized_patterns_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_pattern_matching_takes_linear_time_on_repetitive_text():
    start_time = time.process_time()
    assert all(
        find_pattern_spans(fragment * 300_000 + " @") == []
        for fragment in ("a", "7", "1-", "+1", "a@", "+1 ")
    )
    assert time.process_time() - start_time < 20


def _enumerate_labellings(length, start=0):
    if start == length:
        yield []
    for last in range(start, min(start + 3, length)):
        for label in range(last > start, 3):
            yield from (
                [(start, last, label), *rest]
                for rest in _enumerate_labellings(length, last + 1)
            )


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    length = 6
    model = SemiCrf(labels=3, features=18, longest=3)
    model.weights[:], model.transitions[:] = rng.normal(size=(18, 3)), rng.normal(
        size=(3, 3)
    )

    def build_candidates(last):
        valid_mask = np.arange(3) <= last[:, None]
        return CandidateSpans(
            valid_mask, (3 * last[:, None] + np.arange(3))[valid_mask][None]
        )

    def count_features(labelling):
        span_counts = np.zeros((18, 3))
        transition_counts = np.zeros((3, 3))
        prev_label = 0
        for first, last, label in labelling:
            span_counts[4 * last - first, label] += 1
            transition_counts[prev_label, label] += 1
            prev_label = label
        return np.vstack([span_counts, transition_counts])

    labellings = list(_enumerate_labellings(length))
    bounds = np.array([0, length])
    all_counts = np.array([count_features(labelling) for labelling in labellings])
    unnormalized_probs = np.exp(
        (all_counts * np.vstack([model.weights, model.transitions])).sum(axis=(1, 2))
    )
    entities = [
        np.array([span for span in labelling if span[2]], int).reshape(-1, 3)
        for labelling in labellings
    ]
    decoded = model.entities(
        SimpleNamespace(bounds=bounds, candidates=build_candidates)
    )
    assert np.array_equal(decoded, entities[unnormalized_probs.argmax()])
    target_index = rng.integers(len(labellings))
    gradients = np.vstack(
        model.gradients(
            bounds, build_candidates(np.arange(length)), entities[target_index]
        )
    )
    assert gradients == pytest.approx(
        all_counts[target_index]
        - np.average(all_counts, axis=0, weights=unnormalized_probs),
        abs=1e-4,
    )


def test_span_precision_and_recall_on_held_out_sentences():
    texts, spans = zip(*generate_synthetic_examples(1000, seed=99), strict=True)
    predicted = {
        (i, span)
        for i, text_spans in enumerate(predict_spans(default_span_model(), texts))
        for span in text_spans
    }
    expected = {(i, span) for i, text_spans in enumerate(spans) for span in text_spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("kind", "sentence"),
    [
        ("email", "please write to {jane at example dot com} soon"),
        ("phone", "ring us on {(030) 555-0199}, any time"),
        ("ip", "the host {2001:db8:85a3:0:0:8a2e:370:7334} is down"),
        ("ssn", "his number is {078-05-1120} they said"),
        ("iban", "pay to {DE89370400440532013000} by Friday"),
        ("secret", 'set token = "{04dbebab91ab85687d33eeaaf9ac699e1188f962}" first'),
        ("secret", "log in with password={b7db7aa4a5fcc78305} today"),
        ("person", "we met Dr. {Jane Roe} in town"),
        ("address", "moved to {221 Baker Street} last year"),
        ("birth_date", "was born on {1984-02-29} in a village"),
    ],
)
def test_model_detects_pii_missed_by_patterns(kind, sentence):
    [[span]] = predict_spans(default_span_model(), [re.sub("[{}]", "", sentence)])
    assert (KINDS[span.kind], span.start, span.end) == (
        kind,
        sentence.index("{"),
        sentence.index("}") - 1,
    )


def test_detects_all_entities_across_window_boundaries():
    record = "entry 7 phone: (030) 555-0199, "
    [spans] = predict_spans(default_span_model(), [record * 6000])
    starts = range(0, 6000 * len(record), len(record))
    assert spans == [(start + 15, KINDS.index("phone"), start + 29) for start in starts]


def test_no_false_positives_on_text_resembling_pii():
    texts = [
        "Licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.",
        "On 2021-07-04 we sold 1,250,000 units at $19.99, up 12% from 1998-2004.",
        "Commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 fixes order 1234567890123456 in v1.2.3.",
        "The key to a good name is to call it what it is, and 999.1.1.1 is no address.",
        generate_text(3, 500),
    ]
    assert predict_spans(default_span_model(), texts) == [[]] * len(texts)


def test_detects_and_redacts_pattern_spans_in_edge_case_rows(spark):
    long_text = f"😀 {generate_text(4, 30_000)}"
    redactions = {
        f"{long_text} a.b@c.org": f"{long_text} [EMAIL]",
        f"é {CARD_NUMBER}, 10.0.0.1@x.io!": "é [CARD], [EMAIL]!",
    }
    rows = [*edge_case_rows(), *((500, text) for text in redactions)]
    docs_df = create_documents_df(spark, rows, "spans")
    actual_spans = [
        (
            doc_id,
            tuple(
                (span.start, KINDS.index(span.kind), span.end)
                for span in spans
                if span.by_pattern
            ),
        )
        for doc_id, spans in find_personal_data(docs_df).collect()
    ]
    assert to_multiset(actual_spans) == to_multiset(
        (doc_id, tuple(reference_spans(text or ""))) for doc_id, text in rows
    )
    expected_rows = [
        (doc_id, redactions.get(text, text), "spans", "odd.name")
        for doc_id, text in rows
    ]
    assert to_multiset(redact_personal_data(docs_df)) == to_multiset(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_personal_data(
            redact_personal_data(create_documents_df(spark, []))
        ).collect()
        == []
    )
