from __future__ import annotations

import base64
import random
from collections import Counter

from hireforge.llm.compression import (
    CompressionThresholds,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.frames import to_multiset


def _reference_statistics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def _random_text(num_words):
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(num_words)
    )


def _compressible_text(num_words):
    return " ".join(f"{'z' * 40}{i}" for i in range(num_words))


def test_statistics_match_reference_implementation(spark):
    repeated_text = "a b c d e " + generate_text(5, 40) + " a b c d e"
    rows = [
        *edge_case_rows(),
        (200, repeated_text),
        (201, repeated_text.replace("e ", "e\n", 1)[:-2]),
        (202, "x|y\n \n \nx|y\nx|y\r"),
    ]
    result_df = evaluate_quality(create_documents_df(spark, rows, "n_words", "kept"))
    assert to_multiset(row[:7] for row in result_df.collect()) == to_multiset(
        (doc_id, *_reference_statistics(text)) for doc_id, text in rows
    )


def test_each_threshold_rejects_with_expected_reason(spark):
    texts = {
        "few_words": "only nine words are too few for a text",
        "repeated_words": "buy it now " * 30,
        "repetitive": _compressible_text(200),
        "incompressible": _random_text(200),
        "stray_chunks": f"{_compressible_text(200)} {_random_text(500)}",
    }
    results = (
        evaluate_quality(create_documents_df(spark, enumerate(texts.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in results] == [
        (reason, False) for reason in texts
    ]


def test_keeps_prose_of_any_length_and_script(spark):
    texts = [
        generate_text(7, size, language)
        for size in (10, 30, 100, 400, 3000, 200_000)
        for language in ("north", "east")
    ]
    texts.append(f"{generate_text(8, 3000)} {_random_text(100)}")
    assert to_multiset(
        evaluate_quality(create_documents_df(spark, enumerate(texts))).select(
            "kept", "reason"
        )
    ) == {(True, None): len(texts)}


def test_chunks_cover_the_whole_text():
    assert list(
        map(bytes, CompressionThresholds(chunk_bytes=4).chunks(b"0123456789"))
    ) == [b"0123", b"4567", b"6789"]
    assert CompressionThresholds(chunk_bytes=4).chunks(b"0123") == []


def test_drop_low_quality_keeps_passing_rows_and_all_columns(spark):
    docs_df = create_documents_df(spark, edge_case_rows(), "kept", "reason")
    expected = [
        (doc_id, text, "kept", "reason", "odd.name")
        for doc_id, text in edge_case_rows()
        if len(split_words(text)) >= 10
    ]
    assert to_multiset(drop_low_quality(docs_df)) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(create_documents_df(spark, [])).collect()
        == drop_low_quality(create_documents_df(spark, [])).collect()
        == []
    )
