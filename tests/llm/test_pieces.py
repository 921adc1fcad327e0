from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from sentencepiece import SentencePieceProcessor

from hireforge.llm import piece_lattice
from hireforge.llm.arrays import sizes_to_bounds
from hireforge.llm.piece_lattice import PieceLattice
from hireforge.llm.pieces import PieceModel, decode_pieces, encode_pieces
from hireforge.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    create_documents_df,
    edge_case_rows,
)
from tests.support.frames import to_multiset, create_df

TOKENIZER_PATH = tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)
MODEL = PieceModel(TOKENIZER_PATH)


def _encode_texts(texts):
    ids, bounds = MODEL.encode([text.encode() for text in texts])
    return [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY)
def test_ids_match_sentencepiece(first, second):
    assert _encode_texts([first, second]) == REFERENCE_TOKENIZER.encode([first, second])


def test_ids_match_sentencepiece_on_concatenated_pieces_and_tied_merges():
    rng = random.Random(0)
    texts = [
        REFERENCE_TOKENIZER.decode(rng.choices(range(259, 32000), k=20)).replace(
            " ", "", 15
        )
        for _ in range(2000)
    ]
    texts += [
        f"{fragment * count}a"
        for fragment in (" ", "-", "ab", "\u2581", "=-")
        for count in range(70)
    ]
    assert _encode_texts(texts) == REFERENCE_TOKENIZER.encode(texts)


@pytest.mark.parametrize("overlap", [64, 1])
def test_long_words_match_sentencepiece_regardless_of_window_overlap(
    monkeypatch, overlap
):
    monkeypatch.setattr(piece_lattice, "_WINDOW_OVERLAP", overlap)
    mixed_word = "".join(
        random.Random(2).choices(
            ["an", "er", "a" * 700, "t"], [200, 200, 1, 50], k=1500
        )
    )
    texts = ["x" * 3000 * overlap, "-" * 2001, " " * 1500, "tension" * 300, mixed_word]
    assert _encode_texts(texts) == REFERENCE_TOKENIZER.encode(texts)


def test_unigram_lattice_finds_most_probable_segmentation():
    rng = random.Random(1)
    vocabulary = [
        *"abc",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in vocabulary}

    @cache
    def compute_best_score(word):
        candidate_scores = (
            score + compute_best_score(word[len(piece) :])
            for piece, score in scores.items()
            if word.startswith(piece)
        )
        return max(candidate_scores) if word else 0.0

    words = ["".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in range(300)]
    lattice = PieceLattice(scores, merges=False)
    bounds = sizes_to_bounds([len(word) for word in words])
    piece_ids, offsets = lattice.segment(np.array([*map(ord, "".join(words))]), bounds)
    for word, word_piece_ids in zip(
        words, np.split(piece_ids, np.searchsorted(offsets, bounds[1:-1])), strict=True
    ):
        segmentation = [lattice.pieces[piece_id] for piece_id in word_piece_ids]
        assert "".join(segmentation) == word
        assert sum(map(scores.get, segmentation)) == pytest.approx(
            compute_best_score(word), rel=1e-5
        )


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark):
    encoded_df = encode_pieces(
        create_documents_df(spark, edge_case_rows(), "ids", "n_tokens"), TOKENIZER_PATH
    )
    expected = [
        (doc_id, tuple(REFERENCE_TOKENIZER.encode(text or "")))
        for doc_id, text in edge_case_rows()
    ]
    assert to_multiset(
        (doc_id, n_tokens, tuple(ids), round_trip)
        for doc_id, n_tokens, ids, round_trip in encoded_df.collect()
    ) == to_multiset((doc_id, len(ids), ids, True) for doc_id, ids in expected)
    assert to_multiset(decode_pieces(encoded_df, TOKENIZER_PATH)) == to_multiset(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )


def test_literal_whitespace_marker_fails_round_trip(spark):
    assert (
        not encode_pieces(create_documents_df(spark, [(1, "a\u2581b")]), TOKENIZER_PATH)
        .first()
        .round_trip
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_ids = REFERENCE_TOKENIZER.encode("hello")
    incomplete_utf8_id = REFERENCE_TOKENIZER.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, [1, *hello_ids, None, 2]),
        (2, [-5, 99_999]),
        (3, [*hello_ids, incomplete_utf8_id]),
    ]
    decoded_rows = (
        decode_pieces(
            create_df(spark, rows, "doc_id long, ids array<int>"), TOKENIZER_PATH
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in decoded_rows] == ["", "hello", "⁇  ⁇ ", "hello\ufffd"]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), TOKENIZER_PATH),
            TOKENIZER_PATH,
        ).collect()
        == []
    )
