from __future__ import annotations

import math

import numpy as np
import pytest

from hireforge.llm import language
from hireforge.llm.language import (
    KernelSettings,
    identify_language,
    presence_product,
    train_language_classifier,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support.frames import to_multiset, create_df

LANGUAGES = list(SYLLABLES)


def _labelled(spark, rows):
    return create_df(spark, rows, "lang string, text string").repartition(3)


@pytest.fixture(scope="module")
def classifier(spark):
    class_sizes = {"north": 400, "south": 40, "east": 5}
    rows = [
        (lang, generate_text(seed, 80, lang))
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    edge_cases = [(None, "no label"), ("west", None), ("west", "123"), *rows[:3]]
    settings = KernelSettings(examples_per_language=100, landmarks=30)
    return train_language_classifier(_labelled(spark, rows + edge_cases), settings)


def test_kernel_counts_distinct_shared_ngrams():
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + size]
            for size in (1, 2, 3, 4)
            for start in range(len(text) + 2)
        }

    texts = ["banana bandana", "ананас", "nab"]
    landmark = "a band of ананас"
    landmark_ngrams = language.spectrum(landmark.encode())
    kernel = presence_product(
        [text.upper().encode() for text in texts],
        landmark_ngrams,
        np.full((len(landmark_ngrams), 1), len(landmark_ngrams) ** -0.5),
    )
    expected = [
        len(extract_ngrams(text) & extract_ngrams(landmark))
        / math.sqrt(len(extract_ngrams(text)) * len(extract_ngrams(landmark)))
        for text in texts
    ]
    assert kernel[:, 0] == pytest.approx(expected, rel=1e-5)


def test_chunking_long_text_produces_same_ngrams(monkeypatch):
    expected = language.spectrum(generate_text(1, 300).encode())
    monkeypatch.setattr(language, "_CHARACTERS_PER_STEP", 7)
    assert np.array_equal(language.spectrum(generate_text(1, 300).encode()), expected)


def test_classifies_held_out_texts_of_any_length(spark, classifier):
    rows = [
        (
            doc_id,
            generate_text(
                1000 + doc_id, [6, 40, 400, 9000][doc_id % 4], LANGUAGES[doc_id % 3]
            ),
        )
        for doc_id in range(60)
    ]
    predictions = identify_language(
        create_documents_df(spark, rows), classifier
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (doc_id, LANGUAGES[doc_id % 3]) for doc_id in range(60)
    )
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_learns_language_from_heavily_duplicated_examples(spark):
    rows = [
        *(("north", generate_text(seed, 30)) for seed in range(20)),
        *[("south", generate_text(1, 30, "south"))] * 20_000,
    ]
    model = train_language_classifier(
        _labelled(spark, rows), KernelSettings(examples_per_language=20, landmarks=10)
    )
    assert list(
        model.predict(
            [generate_text(99, 60, lang).encode() for lang in ("north", "south")]
        )[0]
    ) == ["north", "south"]


def test_texts_without_letters_are_undetermined(spark, classifier):
    rows = [*edge_case_rows(), (200, "12 ½ … 😀 _")]
    predictions = identify_language(
        create_documents_df(spark, rows, "lang", "score"), classifier
    ).collect()
    assert to_multiset(
        (doc_id, lang == "und") for doc_id, lang, _ in predictions
    ) == to_multiset(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        score == 0 if lang == "und" else lang in LANGUAGES and 0 <= score <= 1
        for _, lang, score in predictions
    )


def test_handles_empty_training_data_and_empty_input(spark, classifier):
    empty_model = train_language_classifier(_labelled(spark, []))
    assert to_multiset(
        identify_language(create_documents_df(spark, [(1, "text")]), empty_model)
    ) == to_multiset([(1, "und", 0.0)])
    assert identify_language(create_documents_df(spark, []), classifier).collect() == []
