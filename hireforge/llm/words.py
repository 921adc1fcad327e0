"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, punctuation, whitespace
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireforge.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    sizes_to_bounds,
    mix64,
    segment_ids,
    segment_positions,
)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)

# Invisible format characters, such as the soft hyphen, which can occur inside a word.
_INVISIBLE = r"\p{Cf}"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def _spelling(separators: str, fold_case: bool) -> bytes:
    letters = ascii_lowercase if fold_case else ascii_uppercase
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(),
        (letters + " " * len(separators)).encode(),
    )


CASE_SENSITIVE = _spelling(whitespace, fold_case=False)
"""Split on ASCII whitespace and preserve case."""
LOWER_CASE = _spelling(whitespace, fold_case=True)
"""Split on ASCII whitespace and lowercase A-Z."""
UNPUNCTUATED = _spelling(whitespace + punctuation, fold_case=True)
"""Split on ASCII whitespace and punctuation, and lowercase A-Z."""


def normalize_unicode(texts: Sequence[bytes]) -> list[bytes]:
    """Extend `UNPUNCTUATED` normalization to non-ASCII text, so that typographic variants yield the same words.

    Applies case folding and NFKC, which normalizes ligatures, full-width letters and decomposed accents.
    Invisible characters are removed. Curly quotes, dashes and other non-ASCII symbols or whitespace are
    replaced with a space. Accents are preserved.
    """
    folded = (
        text if text.isascii() else normalize("NFKC", text.decode()).casefold().encode()
        for text in texts
    )
    visible = pc.replace_substring_regex(
        pa.array(folded, pa.large_string()), _INVISIBLE, ""
    )
    normalized = pc.replace_substring_regex(visible, _NON_ASCII_SEPARATOR, " ")
    return normalized.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


class Words:
    """The words in a batch of UTF-8 texts, in order. `bounds` delimits each text's range of word indices."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self._joined = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(
            translation_table
        )
        in_word = np.frombuffer(self._joined, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = edges[::2] + 1
        self._sizes = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(
            self._starts, sizes_to_bounds([len(text) + 1 for text in texts])
        )

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return to_binary_column(
            np.frombuffer(self._joined.translate(None, b" "), np.uint8),
            sizes_to_bounds(self._sizes),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte lanes."""
        hashes = self._lane_hashes(self._starts, self._sizes)
        long_words = np.flatnonzero(self._sizes > _LANE_BYTES)
        tail_bounds = sizes_to_bounds((self._sizes[long_words] - 1) // _LANE_BYTES)
        word_indices = long_words[segment_ids(tail_bounds)]
        offsets = _LANE_BYTES * (segment_positions(tail_bounds) + 1)
        tail_hashes = self._lane_hashes(
            self._starts[word_indices] + offsets, self._sizes[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, tail_bounds[:-1])
        return hashes

    def windows(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window per text, given ascending word `offsets`."""
        num_windows = max(len(self) - offsets[-1], 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in offsets:
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + num_windows]
        text_ends = np.repeat(self.bounds[1:], self.counts)[:num_windows]
        window_starts = np.flatnonzero(np.arange(num_windows) + offsets[-1] < text_ends)
        return window_starts, mix64(hashes[window_starts])

    def _lane_hashes(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        lanes = np.ndarray(
            len(self._joined) - _LANE_BYTES + 1, "<u8", self._joined, strides=(1,)
        )
        return mix64(
            mix64(lanes[starts] & _LANE_MASKS[np.minimum(bytes_left, _LANE_BYTES)])
            + bytes_left.view(np.uint64)
        )
