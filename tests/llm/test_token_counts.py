from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from hireforge.llm.token_counts import ChunkedEncoder, count_tokens
from hireforge.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support.frames import to_multiset

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
SMALL_CHUNK_ENCODER = ChunkedEncoder(TOKENIZER_PATH, chunk_chars=9, overlap_chars=5)


def _ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def _encode_in_chunks(text):
    return np.concatenate([ids for ids, _ in SMALL_CHUNK_ENCODER.splice(text)]).tolist()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY)
def test_chunked_encoding_matches_full_text_encoding(first, second):
    assert _encode_in_chunks(first + second + first) == _ids(first + second + first)


@pytest.mark.parametrize(
    "unit",
    ["a", " ", "\n", "7", "'s", "'", "漢", "<|endoftext|>", "  <|endoftext|>", " \n"],
)
def test_chunked_encoding_matches_reference_on_repetitive_text(unit):
    text = f"start {unit * 200}end of it"
    assert _encode_in_chunks(text) == _ids(text)


def test_counts_match_reference_tokenizer_on_edge_cases(spark):
    counts_df = count_tokens(
        create_documents_df(spark, edge_case_rows(), "n_tokens"), TOKENIZER_PATH
    ).select("doc_id", "n_bytes", "n_tokens")
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), len(_ids(text)))
        for doc_id, text in edge_case_rows()
    )


def test_overlap_widens_only_when_no_safe_boundary_is_found(spark):
    texts = [
        generate_text(1, 2000),
        f"{generate_text(2, 100)} {'q' * 3000} {generate_text(3, 500)}",
    ]
    regular_row, long_word_row = (
        count_tokens(
            create_documents_df(spark, enumerate(texts)), TOKENIZER_PATH, 1000, 64
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [regular_row.n_tokens, long_word_row.n_tokens] == [
        len(_ids(text)) for text in texts
    ]
    assert regular_row.n_chunks > 10 and regular_row.n_widenings == 0
    assert long_word_row.n_widenings >= 5


def test_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(SMALL_CHUNK_ENCODER, "_most_bytes", 500)
    assert _encode_in_chunks(generate_text(4, 300)) == _ids(generate_text(4, 300))


def test_rejects_tokenizer_without_known_safe_boundaries():
    with pytest.raises(ValueError, match="byte-level"):
        ChunkedEncoder(tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, []), TOKENIZER_PATH).collect() == []
