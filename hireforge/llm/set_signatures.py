"""Build word shingle sets and signatures such that any two similar sets share at least one signature.

If the hash range is split into more buckets than the maximum symmetric difference of two similar sets, they must match
on at least one whole bucket. A bucket's signature hashes all its shingles, so unlike a single shingle it rarely matches
by chance. The bucket count depends on the larger set's size class, so each set gets signatures for every such class.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from hireforge.llm.arrays import (
    sizes_to_bounds,
    distinct,
    mix64,
    is_run_start,
    segment_ids,
)
from hireforge.llm.words import LOWER_CASE, Words

SIGNATURE_DTYPE = np.dtype([("signature", "<i8"), ("owner", "<i8"), ("spare", "<i4")])
"""`spare` is the number of signatures the `owner` set can drop in that size class without missing a similar set."""

CLASS_MASK = 63
"""Bit mask for a signature's size class. Sets of class `c` have at most 2 ** `c` shingles."""

_SINGLE_SHINGLE_CLASS = 0
_MIN_SIZE_CLASS = 4
# Extra buckets compensate for empty ones and allow a set's most frequent signatures to be dropped.
_EXTRA_PARTS = 8
_EXTRA_PARTS_PERCENT = 15


def build_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A too-short text yields one shingle, or none if empty."""
    words = Words(texts, LOWER_CASE)
    offsets, hashes = words.windows(range(shingle_words))
    sets = [
        distinct(hashes[start:end])
        for start, end in pairwise(np.searchsorted(offsets, words.bounds).tolist())
    ]
    for text_idx in np.flatnonzero((words.counts > 0) & (words.counts < shingle_words)):
        word_hashes = words.hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        sets[text_idx] = mix64(
            word_hashes + np.arange(1, len(word_hashes) + 1, dtype=np.uint64)
        ).sum(keepdims=True)
    return sets


def compute_signatures(
    sets: list[np.ndarray], ids: np.ndarray, percent: int
) -> np.ndarray:
    """Return the `SIGNATURE_DTYPE` records of non-empty sets for a similarity threshold of `percent`."""
    sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
    shingles = np.concatenate([np.empty(0, np.uint64), *sets])
    max_match_size = 100 * sizes // percent
    size_class = _size_class(sizes)
    max_class = _size_class(max_match_size)
    records = []
    needs_fallback = np.zeros(len(sets), bool)

    while (is_active := size_class <= max_class).any():
        size_limit = 1 << size_class
        n_buckets = (
            _max_symmetric_difference(2 * size_limit, percent)
            * (100 + _EXTRA_PARTS_PERCENT)
            // 100
            + _EXTRA_PARTS
        )
        hashes = shingles[np.repeat(is_active, sizes)]
        set_idx = segment_ids(sizes_to_bounds(sizes * is_active))
        bucket = (hashes >> 33).view(np.int64) * n_buckets[set_idx] >> 31
        starts = np.flatnonzero(is_run_start(bucket) | is_run_start(set_idx))
        set_idx = set_idx[starts]
        max_difference = _max_symmetric_difference(
            sizes + np.minimum(size_limit, max_match_size), percent
        )
        spare = np.bincount(set_idx, minlength=len(sets)) - max_difference - 1
        needs_fallback |= is_active & (spare < 0)
        records.append(
            _build_records(
                np.add.reduceat(hashes, starts),
                size_class[set_idx],
                ids[set_idx],
                spare[set_idx],
            )
        )
        size_class = size_class + 1

    # Two similar sets share a non-empty bucket unless both have too few. Fall back to single shingles for those sets.
    hashes = shingles[np.repeat(needs_fallback, sizes)]
    set_idx = segment_ids(sizes_to_bounds(sizes * needs_fallback))
    spare = sizes - (100 - percent) * sizes // 100 - 1
    return np.concatenate(
        [
            *records,
            _build_records(hashes, _SINGLE_SHINGLE_CLASS, ids[set_idx], spare[set_idx]),
        ]
    )


def _size_class(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.searchsorted(1 << np.arange(CLASS_MASK), sizes), _MIN_SIZE_CLASS
    )


def _max_symmetric_difference(combined_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum size of the symmetric difference between two similar sets."""
    return combined_sizes * (100 - percent) // (100 + percent)


def _build_records(
    hashes: np.ndarray, size_class: np.ndarray | int, ids: np.ndarray, spare: np.ndarray
) -> np.ndarray:
    records = np.empty(len(hashes), SIGNATURE_DTYPE)
    records["signature"] = mix64(hashes).view(np.int64) & ~CLASS_MASK | size_class
    records["owner"], records["spare"] = ids, spare
    return records
