"""Compute exact token counts for documents of any size by encoding overlapping chunks and splicing them.

A byte-level tokenizer first splits a text into pre-tokens from left to right, then applies merges only within each.
Pre-tokenization has no lookbehind and looks ahead only a few characters past each boundary. Therefore:

- A boundary in the left chunk is also one in the full text, provided its lookahead fits within the chunk.
- If the right chunk has a boundary at the same offset, it is pre-tokenized from there exactly like the full text.

Such a shared boundary is a safe splice point. If the overlap has none, e.g. inside a very long word, it is doubled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hireforge.llm.arrays import sizes_to_bounds, is_run_start, segment_ids
from hireforge.llm.batches import Columns, map_texts
from hireforge.llm.tokenizer_files import TokenizerFile
from hireforge.llm.word_memo import CachingWordEncoder

# `span` is the pre-token's length in characters for its first token, and 0 for continuation tokens.
_TOKEN_DTYPE = np.dtype([("id", "<u4"), ("span", "<u4")])
_MAX_CONTRACTION_LENGTH = len("'ll")


@dataclass(frozen=True)
class _Chunk:
    """The tokens of `text[start:end]`, encoded independently of the rest of the text."""

    start: int
    end: int
    tokens: np.ndarray

    @property
    def boundaries(self) -> np.ndarray:
        """For each token, the offset in the text at which its pre-token ends."""
        return self.start + np.cumsum(self.tokens["span"], dtype=np.int64)

    def ids_between(self, start: int, end: int) -> np.ndarray:
        return self.tokens["id"][
            slice(*np.searchsorted(self.boundaries, (start, end), side="right"))
        ]


class ChunkedEncoder(CachingWordEncoder):
    """Encodes texts in chunks of `chunk_chars` characters, each extended to overlap the next by `overlap_chars`."""

    def __init__(
        self, tokenizer_path: str, chunk_chars: int = 16384, overlap_chars: int = 128
    ) -> None:
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk")
        self._tokenizer = TokenizerFile(tokenizer_path)
        if not self._tokenizer.is_byte_level:
            raise ValueError(
                f"Seams are proven only for byte-level tokenizers without a normalizer: {tokenizer_path}"
            )
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        self._lookahead = self._tokenizer.longest_added_token + _MAX_CONTRACTION_LENGTH
        super().__init__(_TOKEN_DTYPE)

    def count(self, texts: list[bytes]) -> Columns:
        """Count each text's bytes, tokens, chunks and overlap doublings. Single-chunk texts are encoded as a batch."""
        n_bytes = np.array([len(text) for text in texts], np.int64)
        _, bounds = self._encode_texts(
            [text if len(text) <= self._chunk_chars else b"" for text in texts]
        )
        n_tokens = np.diff(bounds)
        n_chunks = np.ones_like(n_bytes)
        n_widenings = np.zeros_like(n_bytes)
        for row in np.flatnonzero(n_bytes > self._chunk_chars):
            chunk_stats = [
                (len(ids), doublings)
                for ids, doublings in self.splice(texts[row].decode())
            ]
            n_chunks[row] = len(chunk_stats)
            n_tokens[row], n_widenings[row] = np.sum(chunk_stats, axis=0)
        return n_bytes, n_tokens, n_chunks, n_widenings

    def splice(self, text: str) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the token IDs from each splice point to the next, and the number of overlap doublings needed."""
        left = self._chunk(text, 0, self._chunk_chars + self._overlap_chars)
        splice_offset = 0
        doublings = 0
        while left.end < len(text):
            overlap = self._overlap_chars << doublings
            right = self._chunk(text, left.end - overlap, left.end + self._chunk_chars)
            common = np.intersect1d(
                left.boundaries[left.boundaries > right.start],
                right.boundaries[: 4 * overlap],
            )
            if len(common) and common[0] + self._lookahead <= left.end:
                yield left.ids_between(splice_offset, common[0]), doublings
                left = right
                splice_offset = int(common[0])
                doublings = 0
            else:
                left = self._chunk(text, splice_offset, left.end + overlap)
                doublings = doublings + 1
        yield left.ids_between(splice_offset, len(text)), doublings

    def _chunk(self, text: str, start: int, end: int) -> _Chunk:
        return _Chunk(
            start,
            min(end, len(text)),
            self._encode_texts([text[start:end].encode()])[0],
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._tokenizer.may_cut(data)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes, ids, pre_tokens, starts = [], [], [], []
        for encoding in self._tokenizer.encode(words, offsets=True):
            sizes.append(len(encoding))
            ids += encoding.ids
            pre_tokens += encoding.word_ids
            starts += [start for start, _ in encoding.offsets]

        bounds = sizes_to_bounds(sizes)
        char_bounds = sizes_to_bounds([len(word) for word in words])
        word_idx = segment_ids(bounds)
        starts_pre_token = is_run_start(word_idx) | is_run_start(np.array(pre_tokens))
        tokens = np.zeros(len(ids), _TOKEN_DTYPE)
        tokens["id"] = ids
        tokens["span"][starts_pre_token] = np.diff(
            (char_bounds[word_idx] + starts)[starts_pre_token], append=char_bounds[-1]
        )
        return tokens, bounds


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, n_chunks, n_widenings) for each row, including duplicates and null IDs.

    `n_tokens` matches the tokenizer library's count for the full text. A null or empty text has zero bytes and tokens.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        ChunkedEncoder(tokenizer_path, chunk_chars, overlap_chars)
    )
    schema = "n_bytes long, n_tokens long, n_chunks long, n_widenings long"
    return map_texts(docs, lambda texts: encoder.value.count(texts), schema)
