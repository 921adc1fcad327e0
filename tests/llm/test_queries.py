"""Validate corpus jobs on the sample tables against reference SQL, tokenizer libraries and held-out labels."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hireforge.llm import queries
from hireforge.llm.__main__ import main
from hireforge.llm.pii_patterns import PATTERN_KINDS
from hireforge.llm.tokenizer_files import tokenizer_path
from hireforge.statements import load_statement
from tests.llm.test_pii import reference_spans
from tests.support.frames import assert_matches_sql, to_multiset, run_duckdb_query


@pytest.fixture(scope="module")
def corpus(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(
        run_duckdb_query(
            corpus, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        )[1]
    )


def test_word_statistics_match_sql(spark, corpus):
    quality_df = queries.quality_rules(spark, corpus)
    assert_matches_sql(
        quality_df.select(quality_df.columns[:7]),
        corpus,
        load_statement("llm", "word_statistics"),
    )


def test_base_scores_match_sql_and_model_beats_baseline_on_held_out_texts(
    spark, corpus
):
    scores_df = queries.language_model_scores(spark, corpus)
    assert_matches_sql(
        scores_df.drop("score"), corpus, load_statement("llm", "unigram_scores")
    )
    assert (
        np.mean(
            [
                row.score > row.base_score
                for row in scores_df.filter("held_out").collect()
            ]
        )
        > 0.9
    )


def test_connected_components_match_sql(spark, corpus):
    assert_matches_sql(
        queries.similar_documents(spark, corpus),
        corpus,
        load_statement("llm", "similar_documents"),
    )


def test_pii_pattern_digests_match_reference(spark, corpus, texts):
    for doc_id, *counts, digest, spans in queries.personal_data(
        spark, corpus
    ).collect():
        expected_spans = reference_spans(texts[doc_id])
        serialized_spans = [
            f"{PATTERN_KINDS[kind]}:{start}:{end}"
            for start, kind, end in expected_spans
        ]
        assert counts == [
            sum(span[1] == kind for span in expected_spans) for kind in range(4)
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))


def test_stored_ids_match_reference_tokenizer(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.STORE_TOKENIZER))
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert to_multiset(queries.token_store(spark, corpus)) == to_multiset(expected)


def test_piece_ids_match_sentencepiece(spark, corpus, texts):
    model = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    actual = {
        row.doc_id: row.ids
        for row in queries.sentencepiece_ids(spark, corpus)
        .filter("round_trip")
        .collect()
    }
    assert actual == {doc_id: model.encode(text) for doc_id, text in texts.items()}


def test_cli_token_counts_match_reference_tokenizer(spark, corpus, texts, tmp_path):
    main(["token_counts", corpus, str(tmp_path / "counts")])
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNT_TOKENIZER))
    expected_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    assert to_multiset(
        row[:4] for row in spark.read.parquet(str(tmp_path / "counts")).collect()
    ) == to_multiset(
        (doc_id, len(texts[doc_id].encode()), n_tokens, n_tokens > 1024)
        for doc_id, n_tokens in expected_counts.items()
    )


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, corpus, texts
):
    def normalize_text(text):
        return " ".join(
            [
                "",
                *"".join(
                    char if char.isalnum() else " " for char in text.lower()
                ).split(),
                "",
            ]
        )

    benchmark_items = [
        normalize_text(text)
        for (text,) in run_duckdb_query(corpus, "SELECT text FROM benchmark")[1]
    ]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize_text(text).__contains__, benchmark_items))
    }
    contaminated_df = queries.benchmark_contamination(spark, corpus).filter(
        "contaminated"
    )
    assert {row.doc_id for row in contaminated_df.collect()} == expected_ids


@pytest.mark.parametrize(
    ("query", "truth", "column", "folds", "remainder"),
    [
        (
            queries.quality_scores,
            "SELECT doc_id, quality FROM labels",
            "predicted",
            3,
            1,
        ),
        (queries.languages, "SELECT doc_id, lang FROM documents", "lang_pred", 5, 0),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, corpus, texts, query, truth, column, folds, remainder
):
    rows = query(spark, corpus).collect()
    labels = dict(run_duckdb_query(corpus, truth)[1])
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, crc32(str(doc_id).encode()) % folds == remainder) for doc_id in texts
    )
    assert (
        np.mean(
            [
                row[column] == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.95
    )
