"""Load tokenizers in the JSON format of the `tokenizers` library and find safe split points in their input."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
from tokenizers import Encoding, Tokenizer

from hireforge.llm.word_memo import byte_pairs

# Tokenizer pipeline steps that are known never to cross a word boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_BYTE_LEVEL_SPLIT = {**_BYTE_LEVEL, "use_regex": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"pattern": {"Regex": r"\s+"}, "content": " "},
)
_PLAIN_ADDED_TOKEN = {"single_word": False, "lstrip": False, "rstrip": False}

# Latin-1 letters that are unchanged by NFC and whose lowercase forms are in the same set.
_PLAIN_WORD = re.compile(r"[ \n]*([A-Za-zÀ-ÖØ-öø-ÿ]+)")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_BYTE_TO_UNICODE = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

_WORDS_PER_CALL = 4096


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


def _build_word_end_table() -> np.ndarray:
    table = np.zeros((256, 256), bool)
    table[ord("!") :, list(b" \n")] = True
    table[np.ix_(list(ascii_letters.encode()), list(b".,;:!?"))] = True
    return table.ravel()


_WORD_ENDS = _build_word_end_table()


def _is_word_end(data: np.ndarray) -> np.ndarray:
    is_end = _WORD_ENDS.take(byte_pairs(data))
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes, and whitespace runs must not be split.
    is_end[1:] &= data[:-2] != 0xC2
    is_end[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_end


class TokenizerFile:
    """A tokenizer that is loaded on the driver and serialized to the executors as JSON.

    It never truncates, pads or adds special tokens. Special token strings in the input get the library's
    default handling.
    """

    def __init__(self, path: str) -> None:
        definition = json.loads(Path(path).read_bytes()) | dict.fromkeys(
            ("truncation", "padding", "post_processor")
        )
        self._definition = json.dumps(definition)
        added = definition["added_tokens"]
        normalizers = _get_steps(definition["normalizer"], "normalizers")
        first_step, *other_steps = _get_steps(
            definition["pre_tokenizer"], "pretokenizers"
        ) or [{}]

        self.id_count = max(
            [len(definition["model"]["vocab"]), *(token["id"] + 1 for token in added)]
        )
        self.longest_added_token = max(
            (len(token["content"]) for token in added), default=0
        )
        self.keeps_words_apart = (
            all(_matches_any(step, *_NORMALIZERS) for step in normalizers)
            and _matches_any(first_step, _BYTE_LEVEL_SPLIT, _WORD_SPLIT)
            and all(_matches_any(step, _BYTE_LEVEL) for step in other_steps)
            and all(_matches_any(token, _PLAIN_ADDED_TOKEN) for token in added)
            and not any(
                _is_word_end(np.frombuffer(token["content"].encode(), np.uint8)).any()
                for token in added
            )
        )
        self.is_byte_level = (
            self.keeps_words_apart
            and not normalizers
            and _matches_any(first_step, _BYTE_LEVEL_SPLIT)
        )
        self._lowers_plain_words = (
            self.keeps_words_apart
            and {"type": "Lowercase"} in normalizers
            and _matches_any(first_step, _WORD_SPLIT)
            and len(other_steps) == 1
            and not any(
                _PLAIN_WORD.fullmatch(token["content"] + "a") for token in added
            )
        )

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte boundaries that no token spans. All false if any pipeline step is unrecognized."""
        return _is_word_end(data) & self.keeps_words_apart

    def encode(self, texts: list[str], offsets: bool) -> Iterator[Encoding]:
        encode_batch = (
            self._tokenizer.encode_batch
            if offsets
            else self._tokenizer.encode_batch_fast
        )
        for start in range(0, len(texts), _WORDS_PER_CALL):
            yield from encode_batch(
                texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )

    def ids(self, words: list[str]) -> list[list[int]]:
        """Return each word's token ids. As a fast path, plain words (a single pre-token) go directly to the model."""
        matches = [
            self._lowers_plain_words and _PLAIN_WORD.fullmatch(word) for word in words
        ]
        fallback = self.encode(
            [word for word, m in zip(words, matches, strict=True) if not m],
            offsets=False,
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(_to_pre_token(m[1]))]
                if m
                else next(fallback).ids
            )
            for m in matches
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)


def _to_pre_token(word: str) -> str:
    lower = word.lower()
    return (
        lower
        if lower.isascii()
        else lower.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
    )


def _get_steps(component: dict | None, sequence_field: str) -> list[dict]:
    return [] if component is None else component.get(sequence_field, [component])


def _matches_any(step: dict, *known_configs: dict) -> bool:
    return any(
        all(step.get(field) == value for field, value in config.items())
        for config in known_configs
    )
