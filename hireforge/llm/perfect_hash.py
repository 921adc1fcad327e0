"""Minimal perfect hash function for 64-bit keys, using about three bits per key.

See Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Each level is a bitmap:
keys that hash to a unique position set that bit, and colliding keys fall through to the next, smaller level. A key's
slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

import numpy as np

from hireforge.llm.arrays import sizes_to_bounds, is_duplicated, mix64

_WORD_BITS = 64
_BITS_PER_KEY = 2


class PerfectHash:
    """Maps a fixed set of `n` keys to slots 0 to `n - 1`. A lookup probes fewer than two levels on average."""

    def __init__(self, level_bits: np.ndarray, bitmap: np.ndarray) -> None:
        self._level_bits = level_bits
        self._bitmap = bitmap
        self._bits_before = sizes_to_bounds(np.bitwise_count(bitmap))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if is_duplicated(keys).any():
            raise ValueError("The keys of a perfect hash must differ")
        levels = []
        while len(keys):
            num_bits = -(-_BITS_PER_KEY * len(keys) // _WORD_BITS) * _WORD_BITS
            positions = _bit_positions(keys, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        bitmap = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(np.array([len(level) for level in levels], "<u8"), bitmap)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the level count, each level's size in bits, then the bitmaps."""
        return (
            len(self._level_bits).to_bytes(8, "little")
            + self._level_bits.tobytes()
            + self._bitmap.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original set gets -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, num_bits in enumerate(self._level_bits.tolist()):
            if not len(pending):
                break
            word, bit = np.divmod(
                level_offset + _bit_positions(keys[pending], level, num_bits),
                _WORD_BITS,
            )
            upper_bits = self._bitmap[word] >> bit.astype(np.uint64)
            is_set = (upper_bits & 1).astype(bool)
            slots[pending[is_set]] = (
                self._bits_before[word + 1] - np.bitwise_count(upper_bits)
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + num_bits
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(num_bits)).astype(
        np.int64
    )
