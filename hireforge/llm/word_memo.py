"""Word-level caching for tokenizers.

A tokenizer never merges across certain boundaries, such as the space before a word. Texts are split at those
boundaries, and only words missing from the executor's cache are tokenized. The result is the same as
tokenizing the full texts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from hireforge.llm.arrays import to_binary_column, sizes_to_bounds, to_ragged_array

_BYTES_PER_ENTRY = 110


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an index into a flattened 256 x 256 lookup table."""
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


class CachingWordEncoder(ABC):
    """An encoder that caches tokens per word and clears the cache once it exceeds `max_bytes`."""

    def __init__(self, dtype: np.typing.DTypeLike, max_bytes: int = 96 << 20) -> None:
        self._dtype = dtype
        self._most_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    @abstractmethod
    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries between adjacent bytes where a text can safely be split."""

    @abstractmethod
    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize uncached words into a ragged array."""

    def _encode_texts(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize UTF-8 texts into a ragged array."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = sizes_to_bounds([len(text) for text in texts])
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._may_cut(data)
        is_split[text_bounds] = True
        split_points = np.flatnonzero(is_split)

        words = to_binary_column(data, split_points).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        tokens, word_bounds = to_ragged_array(
            pa.array(encoded, pa.large_binary()).take(words.indices), self._dtype
        )
        return tokens, word_bounds[np.searchsorted(split_points, text_bounds)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._bytes > self._most_bytes:
            self._known, self._bytes = {}, 0
        results = list(map(self._known.get, words))
        misses = [index for index, tokens in enumerate(results) if tokens is None]
        if misses:
            flat_tokens, bounds = self._encode_words(
                [words[index].decode() for index in misses]
            )
            encoded = to_binary_column(
                flat_tokens.astype(self._dtype), bounds
            ).to_numpy(zero_copy_only=False)
            for index, tokens in zip(misses, encoded, strict=True):
                results[index] = self._known[words[index]] = tokens
                self._bytes += _BYTES_PER_ENTRY + len(words[index]) + len(tokens)
        return results
