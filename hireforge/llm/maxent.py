"""A hashed maximum-entropy model of the next word class (Goodman, 2001; Mikolov et al., 2011).

Classes are predicted with a hierarchical softmax: first a group of classes, then a subgroup, then the class itself.
Each context feature is hashed together with the parent group to one row of weights. A token therefore uses only a few
rows, and a batch is scored by gathering just those rows, once per distinct context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hireforge.llm.arrays import GOLDEN_GAMMA, mix64, is_run_start, segment_positions

_GRAMS_PER_STEP = 8192


@dataclass(frozen=True)
class ModelShape:
    """A softmax tree of depth `levels` with `branching` children per node, over 2 ** `row_bits` rows of weights.

    Each entry in `contexts` defines a feature by the lookback distances of its words. The defaults are a bigram, a
    trigram and a skip bigram.
    """

    branching: int = 16
    levels: int = 3
    row_bits: int = 16
    contexts: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))

    def __post_init__(self) -> None:
        if self.branching < 2 or self.branching.bit_count() != 1:
            raise ValueError(f"branching must be a power of two, got {self.branching}")
        if (self.history + 1) * self.classes.bit_length() > 63:
            raise ValueError("A class and its history must fit into 63 bits")

    @property
    def classes(self) -> int:
        return self.branching**self.levels

    @property
    def history(self) -> int:
        return max(map(max, self.contexts))


class _SoftmaxLevel(NamedTuple):
    """The distinct softmaxes at one level of the hierarchy.

    For each n-gram in the `grams` slice, `own` is the index of its softmax and `right` is its target branch.
    """

    rows: list[np.ndarray]
    probabilities: np.ndarray
    grams: slice
    own: np.ndarray
    right: np.ndarray


class MaxentModel:
    """The weights are added to the log class priors, so an untrained model predicts the class frequencies."""

    def __init__(self, shape: ModelShape, class_mass: np.ndarray) -> None:
        self.shape = shape
        self.weights = np.zeros((1 << shape.row_bits, shape.branching), np.float32)
        group_counts = (shape.branching**level for level in range(shape.levels))
        masses = (
            class_mass.reshape(n_groups, shape.branching, -1).sum(axis=2)
            for n_groups in group_counts
        )
        self._priors = [
            np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)
            for mass in masses
        ]

    def log_probabilities(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each class given the preceding classes in the same text."""
        ngrams, inverse_idx = np.unique(
            self._grams(classes, bounds), return_inverse=True
        )
        probabilities = np.ones(len(ngrams))
        for level in self._softmaxes(ngrams):
            probabilities[level.grams] *= level.probabilities.take(
                level.own * self.shape.branching + level.right
            )
        return np.log10(probabilities)[inverse_idx]

    def count_features(
        self, classes: np.ndarray, bounds: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate the observed and expected feature counts into the two halves of `counts`.

        Their difference is the gradient of the log likelihood.
        """
        (observed, expected), width = counts.reshape(2, -1), self.shape.branching
        ngrams, freqs = np.unique(self._grams(classes, bounds), return_counts=True)
        # View the array as complex numbers so that each addition updates two adjacent elements.
        expected = expected.view(np.complex128)
        pair_idx = np.tile(np.arange(width // 2), _GRAMS_PER_STEP)
        for level in self._softmaxes(ngrams):
            chunk_freqs = freqs[level.grams].astype(np.float64)
            deltas = (
                (level.probabilities * np.bincount(level.own, chunk_freqs)[:, None])
                .view(np.complex128)
                .ravel()
            )
            for rows in level.rows:
                np.add.at(observed, rows[level.own] * width + level.right, chunk_freqs)
                np.add.at(
                    expected,
                    np.repeat(rows * (width // 2), width // 2)
                    + pair_idx[: len(deltas)],
                    deltas,
                )

    def _grams(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Pack each class into an integer with its history in the higher bits, where 0 marks the start of the text."""
        ngrams = classes.astype(np.int64)
        position = segment_positions(bounds)
        bits = self.shape.classes.bit_length()
        for distance in range(1, self.shape.history + 1):
            ngrams[distance:] |= (
                (classes[:-distance] + 1) * (position[distance:] >= distance)
            ) << (distance * bits)
        return ngrams

    def _softmaxes(self, ngrams: np.ndarray) -> Iterator[_SoftmaxLevel]:
        """Yield the softmaxes per chunk and level. Expects sorted `ngrams`, so those sharing a softmax are adjacent."""
        shape = self.shape
        ones = np.ones(self.shape.branching, np.float32)
        bits = shape.classes.bit_length()
        branch_bits = shape.branching.bit_length() - 1
        masks = [
            sum(((1 << bits) - 1) << (distance * bits) for distance in context)
            for context in shape.contexts
        ]
        for start in range(0, len(ngrams), _GRAMS_PER_STEP):
            chunk = slice(start, start + _GRAMS_PER_STEP)
            hashes = [
                mix64((ngrams[chunk] & mask) | feature_idx)
                for feature_idx, mask in enumerate(masks)
            ]
            for level, prior in enumerate(self._priors):
                path = ngrams[chunk] >> (branch_bits * (shape.levels - 1 - level))
                is_start = is_run_start(path >> branch_bits)
                starts = np.flatnonzero(is_start)
                group = (path[starts] >> branch_bits) & (len(prior) - 1)
                salt = mix64(group * shape.levels + level)
                rows = [
                    ((h[starts] ^ salt) * GOLDEN_GAMMA >> (64 - shape.row_bits)).view(
                        np.int64
                    )
                    for h in hashes
                ]
                scores = prior.take(group, axis=0)
                for feature_rows in rows:
                    scores += self.weights.take(feature_rows, axis=0)
                np.exp(scores, out=scores)
                scores /= (scores @ ones)[:, None]
                yield _SoftmaxLevel(
                    rows,
                    scores,
                    chunk,
                    np.cumsum(is_start) - 1,
                    path & (shape.branching - 1),
                )
