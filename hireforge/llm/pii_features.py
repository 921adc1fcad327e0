"""Tokenization and span-level feature extraction for PII detection.

Every entity contains a digit or an at sign, or follows a cue word. The model never labels text far from these anchors
as an entity, so only the regions around them are tokenized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import regex

from hireforge.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, mix64, segment_positions
from hireforge.llm.pii_patterns import luhn_sums
from hireforge.llm.semi_crf import CandidateSpans

MAX_ENTITY_TOKENS = 16
FEATURE_BITS = 16

# Context words that signal each kind of PII, in English, German, French and Spanish.
CUE_WORDS = {
    "phone": "phone tel telephone mobile fax call telefon téléphone teléfono".split(),
    "card": "card visa mastercard amex karte carte tarjeta".split(),
    "ssn": ["ssn"],
    "secret": "password passwd pwd token secret key apikey bearer passwort contraseña".split(),
    "title": "mr mrs ms dr prof herr frau monsieur madame mme señor señora sr sra".split(),
    "name": "name dear signed nom nombre".split(),
    "birth": "born dob birth birthday birthdate geboren naissance nacimiento".split(),
}
# Words that occur within entities.
ENTITY_PART_WORDS = {
    "street": "street st avenue ave road rd lane drive boulevard straße strasse weg rue calle avenida".split(),
    "month": "january february march april may june july august september october november december".split(),
    "domain": "com org net edu gov io".split(),
    "at": ["at"],
    "dot": ["dot"],
}
_GROUP_BY_WORD = {
    word: group
    for group, words in (CUE_WORDS | ENTITY_PART_WORDS).items()
    for word in words
}

ANCHOR = rf"(?i)[0-9@]+|[\[(]at[\])]|\b(?:dot|{'|'.join(word for words in CUE_WORDS.values() for word in words)})\b"
_ANCHOR = re.compile(ANCHOR, re.ASCII)
_TOKEN = re.compile(r"[^\W_]+|\S")
_TO_WORD_END = regex.compile(r"[\p{L}\p{N}]*")
_TO_WORD_START = regex.compile(r"(?r)[\p{L}\p{N}]*")
_ANCHOR_CONTEXT_CHARS = 64
_CUE_DISTANCE = 4
_WINDOW, _MARGIN = 4096, 256

# A token's fine shape, coarse shape and cue group, followed by the counts that are summed over a span.
_TOKEN_ATTRIBUTES = "fine coarse cue even odd digits letters capitals over_255 dots colons at_signs marks".split()


class Window(NamedTuple):
    """A character range labelled as one sequence. Only entities that start in its `core` are kept."""

    start: int
    end: int
    core: range


def windows(text: str) -> Iterator[Window]:
    """Yield windows around anchors, splitting long regions into several with a context margin on both sides."""
    for start, end in _find_anchor_windows(text):
        core_start = start
        while core_start < end:
            core_end = _TO_WORD_END.match(text, min(core_start + _WINDOW, end)).end()
            window_start = _TO_WORD_START.match(
                text, start, max(core_start - _MARGIN, start)
            ).start()
            yield Window(
                window_start,
                _TO_WORD_END.match(text, min(core_end + _MARGIN, end)).end(),
                range(core_start, core_end),
            )
            core_start = core_end


def _find_anchor_windows(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of the regions around anchors, extended to word boundaries."""
    start = end = 0
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() - _ANCHOR_CONTEXT_CHARS > end:
            if end:
                yield start, end
            start = _TO_WORD_START.match(
                text, end, anchor.start() - _ANCHOR_CONTEXT_CHARS
            ).start()
        if anchor.end() + _ANCHOR_CONTEXT_CHARS > end:
            end = _TO_WORD_END.match(
                text, min(anchor.end() + _ANCHOR_CONTEXT_CHARS, len(text))
            ).end()
    if end:
        yield start, end


def _get_token_shapes(token: str) -> tuple[str, str]:
    """Return the token's fine and coarse word shapes."""
    if not token.isalnum():
        return (token, token) if token.isascii() else ("?", "?")
    if token.isdigit():
        return f"9x{min(len(token), 20)}", "9"
    if token.isalpha():
        case = (
            "a"
            if token.islower()
            else "I" if len(token) == 1 else "A" if token.isupper() else "Aa"
        )
        return case + _GROUP_BY_WORD.get(token.lower(), ""), case
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}([A-Z]{4})?[0-9]*", token):
        style = "account"
    else:
        style = (
            "hex"
            if re.fullmatch(r"[0-9a-f]+", token)
            else "upper" if token.isupper() else "mixed"
        )
    return f"{style}{min((len(token) - 1).bit_length(), 6)}", (
        "a9" if len(token) < 8 else "long a9"
    )


@lru_cache(maxsize=1 << 14)
def _get_token_attributes(token: str) -> tuple[int, ...]:
    group = _GROUP_BY_WORD.get(token.lower())
    digits = re.sub(r"[^0-9]+", "", token)
    return (
        *(crc32(shape.encode()) for shape in _get_token_shapes(token)),
        crc32(group.encode()) if group in CUE_WORDS else 0,
        *luhn_sums(digits),
        len(digits),
        token.isalnum() and not token.isdigit(),
        token.isalpha() and token[0].isupper(),
        token == digits and (len(digits), digits) > (3, "255"),
        token in (".", "dot"),
        token == ":",
        token in ("@", "at"),
        not token.isalnum() and token not in ".:@-_+()[]/,",
    )


class TokenSequences:
    """A batch of tokenized text regions, each forming one input sequence for the model."""

    def __init__(self, regions: Sequence[tuple[str, int, int]]) -> None:
        rows, sizes = [], []
        for text, start, end in regions:
            first_row, prev_end = len(rows), start
            for token in _TOKEN.finditer(text, start, end):
                rows.append(
                    (
                        *token.span(),
                        text.find("\n", prev_end, token.start()) >= 0,
                        *_get_token_attributes(token[0]),
                    )
                )
                prev_end = token.end()
            sizes.append(len(rows) - first_row)

        self.bounds = sizes_to_bounds(sizes)
        self.starts, self.ends, new_line, *columns = (
            np.array(rows, np.int64).reshape(-1, 3 + len(_TOKEN_ATTRIBUTES)).T.copy()
        )
        attrs = dict(zip(_TOKEN_ATTRIBUTES, columns, strict=True))
        self._position = segment_positions(self.bounds)
        self._remaining = np.repeat(sizes, sizes) - 1 - self._position
        self._fine = attrs.pop("fine")
        self._coarse = attrs.pop("coarse")
        self._spaced = (
            np.where(self._position > 0, self.starts > np.roll(self.ends, 1), 1)
            + new_line
        )
        self._is_word = (attrs["digits"] > 0) | (attrs["letters"] > 0)
        self._may_open = self._is_word | np.isin(self._fine, [crc32(b"+"), crc32(b"(")])
        self._cue, self._cue_gap = self._nearest_cue(attrs.pop("cue"))

        # A token's contribution to the Luhn sum depends on the parity of the digit count after it in the span.
        even = attrs.pop("even")
        odd = attrs.pop("odd")
        parity = np.cumsum(attrs["digits"]) % 2
        self._luhn = np.stack(
            [
                sizes_to_bounds(np.where(parity == end_parity, even, odd))
                for end_parity in (0, 1)
            ]
        )
        attrs |= {"spaces": self._spaced, "lines": new_line}
        self._totals = {name: sizes_to_bounds(values) for name, values in attrs.items()}
        self._before, self._after = self._surroundings()

    def candidates(self, last_tokens: np.ndarray) -> CandidateSpans:
        """Build candidate spans. Multi-token spans are single-line, start with a word, `(` or `+`, and end in a word."""
        lookback, last = np.arange(MAX_ENTITY_TOKENS), last_tokens[:, None]
        first = np.maximum(last - lookback, 0)
        on_one_line = (
            self._totals["lines"][last + 1] == self._totals["lines"][first + 1]
        )
        is_valid = (
            (lookback <= self._position[last])
            & on_one_line
            & self._may_open[first]
            & self._is_word[last]
        )
        allowed = is_valid | (lookback == 0)
        fine, coarse = (
            self._spelling(shapes, first)[allowed]
            for shapes in (self._fine, self._coarse)
        )
        first, last = first[allowed], np.broadcast_to(last, allowed.shape)[allowed]

        counts = {
            name: prefix_sum[last + 1] - prefix_sum[first]
            for name, prefix_sum in self._totals.items()
        }
        length = last + 1 - first
        spaces = counts["spaces"] - self._spaced[first]
        digits = np.minimum(counts["digits"], 24)
        has_letters = counts["letters"] > 0
        cue = self._cue[first]
        parity = self._totals["digits"][last + 1] % 2
        passes_luhn = (
            self._luhn[parity, last + 1] - self._luhn[parity, first]
        ) % 10 == 0
        is_card_number = passes_luhn & ~has_letters & (digits >= 13) & (digits <= 19)
        templates = (
            (length,),
            (fine,),
            (coarse,),
            (self._fine[first], length > 1),
            (self._fine[last], length > 1),
            (digits, has_letters),
            (is_card_number,),
            (counts["dots"], counts["over_255"] > 0, has_letters, spaces > 0),
            (np.minimum(counts["at_signs"], 2), counts["dots"] > 0, spaces > 0),
            (counts["colons"], spaces > 0),
            (counts["letters"] - counts["capitals"], spaces),
            (np.minimum(counts["marks"], 2), spaces > 0),
            (cue, self._cue_gap[first]),
            (cue, self._cue_gap[first] > 0, coarse),
            (cue, digits, has_letters),
            *((context[first],) for context in self._before),
            *((context[last],) for context in self._after),
        )
        return CandidateSpans(
            allowed,
            np.stack([_hash_feature(i, parts) for i, parts in enumerate(templates)]),
        )

    def _spelling(self, shapes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Hash each span's sequence of token shapes and the whitespace between them."""
        weights = GOLDEN_GAMMA ** np.arange(1, MAX_ENTITY_TOKENS + 1, dtype=np.uint64)
        terms = (shapes[first] * 3 + self._spaced[first]).view(np.uint64) * weights
        return np.cumsum(terms, axis=1) - terms + shapes[first].view(np.uint64)

    def _at(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` positions ahead of each token, or 0 if that is outside its sequence."""
        return np.where(
            (-offset <= self._position) & (offset <= self._remaining),
            np.roll(values, -offset),
            0,
        )

    def _nearest_cue(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's nearest preceding cue within `_CUE_DISTANCE`, and the number of words between them."""
        cue = np.zeros_like(cues)
        gap = np.zeros_like(cues)
        for distance in range(1, _CUE_DISTANCE + 1):
            cue = np.where(cue == 0, self._at(cues, -distance), cue)
            gap += (cue == 0) * self._at(self._is_word, -distance)
        return cue, gap * (cue != 0)

    def _surroundings(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return left context features for spans starting at each token, and right context for spans ending there."""
        coarse = self._coarse
        spaced = self._spaced
        shift = self._at
        left = shift(coarse, -1) * 3 + spaced
        right = shift(coarse, 1) * 3 + shift(spaced, 1)
        attached_left = (spaced == 0) * (
            1 + (shift(spaced, -1) == 0) * shift(self._is_word, -2)
        )
        attached_right = shift(spaced == 0, 1) * (
            1 + (shift(spaced, 2) == 0) * shift(self._is_word, 2)
        )
        return [left, attached_left, left * attached_left], [
            right,
            attached_right,
            right * attached_right,
        ]


def _hash_feature(template_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    key = np.full(len(parts[0]), template_id + 1, np.uint64)
    for part in parts:
        key = key * GOLDEN_GAMMA + part.astype(np.uint64)
    return (mix64(key) >> (64 - FEATURE_BITS)).astype(np.uint16)
