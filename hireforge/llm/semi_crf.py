"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over batches of token sequences.

A labelling splits a sequence into segments. A segment's score is the sum of its span-level feature weights for its
label, plus a transition weight from the previous label. An entity has at most `longest` tokens and each non-entity
token is its own segment, so dynamic programming can score all boundaries and entity types in linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from hireforge.llm.arrays import segment_ids, segment_positions, runs

OUTSIDE = 0
"""The label for non-entity tokens, also used as the initial state of every sequence."""

_LOG_ZERO = -1e9
_TOKENS_PER_STEP = 2048


class CandidateSpans(NamedTuple):
    """A mask of allowed spans indexed by (last token, length - 1), and the feature indices of those spans."""

    allowed: np.ndarray
    features: np.ndarray


class Sequences(Protocol):
    bounds: np.ndarray

    def candidates(self, last_tokens: np.ndarray) -> CandidateSpans:
        """Return the spans ending at these tokens. Single tokens must be allowed, and no span may cross sequences."""


class SemiCrf:
    def __init__(self, labels: int, features: int, longest: int) -> None:
        self.weights = np.zeros((features, labels), np.float32)
        self.transitions = np.zeros((labels, labels), np.float32)
        self._lengths = np.arange(1, longest + 1)

    def entities(self, sequences: Sequences) -> np.ndarray:
        """Run Viterbi decoding and return the entities as rows of (first token, last token, label)."""
        end_rows, start_scores = self._boundaries(sequences.bounds)
        best_length = np.zeros(start_scores.shape, np.int8)
        prev_label = np.zeros(start_scores.shape, np.int8)
        final_label = np.zeros(len(start_scores), np.int8)
        positions = segment_positions(sequences.bounds)
        # Process all sequences together by token position, scoring spans on demand in batches.
        for tokens in np.array_split(
            np.argsort(positions), len(positions) // _TOKENS_PER_STEP + 1
        ):
            scores = self._scores(sequences.candidates(tokens))
            for rows in runs(positions[tokens]):
                ends = end_rows[tokens[rows]]
                path_scores = scores[rows] + start_scores[ends[:, None] - self._lengths]
                end_scores = path_scores.max(axis=1)
                transition_scores = end_scores[:, :, None] + self.transitions
                best_length[ends], final_label[ends] = path_scores.argmax(
                    axis=1
                ) + 1, end_scores.argmax(axis=1)
                start_scores[ends], prev_label[ends] = transition_scores.max(
                    axis=1
                ), transition_scores.argmax(axis=1)

        non_empty = np.flatnonzero(np.diff(sequences.bounds))
        seq_start = sequences.bounds[non_empty]
        last = sequences.bounds[non_empty + 1] - 1
        label, entities = final_label[end_rows[last]], []
        while len(last):
            first = last + 1 - best_length[end_rows[last], label]
            if label.any():
                entities += np.column_stack([first, last, label])[
                    label != OUTSIDE
                ].tolist()
            is_active = first > seq_start
            seq_start = seq_start[is_active]
            last = first[is_active] - 1
            label = prev_label[end_rows[last], label[is_active]]
        return np.array(sorted(entities), np.int64).reshape(-1, 3)

    def fit(
        self,
        batches: Iterable[tuple[Sequences, np.ndarray]],
        epochs: int,
        learning_rate: float = 0.3,
    ) -> None:
        """Maximize the likelihood of each batch's gold entities with Adagrad."""
        prepared = [
            (seqs.bounds, seqs.candidates(np.arange(seqs.bounds[-1])), gold)
            for seqs, gold in batches
        ]
        parameters = self.weights, self.transitions
        accumulators = [np.full_like(parameter, 0.1) for parameter in parameters]
        for batch in prepared * epochs:
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, self.gradients(*batch), strict=True
            ):
                accumulator += gradient**2
                parameter += learning_rate * gradient / np.sqrt(accumulator)

    def gradients(
        self, bounds: np.ndarray, candidates: CandidateSpans, gold: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
        span_grads, transition_grads = (
            -expected
            for expected in self._expectations(bounds, self._scores(candidates))
        )
        label = np.full(bounds[-1], OUTSIDE)
        length = np.ones(bounds[-1], np.int64)
        for first, last, label_id in gold.tolist():
            length[first:last], length[last], label[last] = (
                0,
                last + 1 - first,
                label_id,
            )
        last = np.flatnonzero(length)
        is_seq_start = segment_positions(bounds)[last] < length[last]
        span_grads[last, length[last] - 1, label[last]] += 1
        np.add.at(
            transition_grads,
            (np.where(is_seq_start, OUTSIDE, label[last - length[last]]), label[last]),
            1,
        )

        errors = span_grads[candidates.allowed]
        weight_grads = np.zeros_like(self.weights)
        span, label_id = np.nonzero(np.abs(errors) > 1e-6)
        np.add.at(
            weight_grads,
            (candidates.features[:, span], label_id),
            errors[span, label_id].astype(np.float32),
        )
        return weight_grads, transition_grads

    def _expectations(
        self, bounds: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the marginal probabilities of labelled spans and expected transition counts by forward-backward."""
        (end_rows, alpha_start), positions = self._boundaries(
            bounds
        ), segment_positions(bounds)
        alpha_end = np.zeros_like(alpha_start)
        order = np.argsort(positions)
        steps = [
            (order[rows], end_rows[order[rows]]) for rows in runs(positions[order])
        ]
        for tokens, ends in steps:
            alpha_end[ends] = _logsumexp(
                scores[tokens] + alpha_start[ends[:, None] - self._lengths]
            )
            alpha_start[ends] = _logsumexp(
                alpha_end[ends][:, :, None] + self.transitions
            )

        p_end = np.zeros_like(alpha_start)
        p_start = np.zeros_like(alpha_start)
        seq_ends = end_rows[bounds[1:][np.diff(bounds) > 0] - 1]
        p_end[seq_ends] = np.exp(
            alpha_end[seq_ends] - _logsumexp(alpha_end[seq_ends])[:, None]
        )
        p_span = np.zeros(scores.shape)
        transition_counts = np.zeros(self.transitions.shape)
        for tokens, ends in reversed(steps):
            p_prev_label = np.exp(
                alpha_end[ends][:, :, None]
                + self.transitions
                - alpha_start[ends][:, None]
            )
            p_transition = p_start[ends][:, None] * p_prev_label
            starts = ends[:, None] - self._lengths
            transition_counts += p_transition.sum(axis=0)
            p_end[ends] += p_transition.sum(axis=2)
            p_span[tokens] = p_end[ends][:, None] * np.exp(
                scores[tokens] + alpha_start[starts] - alpha_end[ends][:, None]
            )
            p_start[starts] += p_span[tokens]
        transition_counts[OUTSIDE] += p_start[end_rows[positions == 0] - 1].sum(axis=0)
        return p_span, transition_counts

    def _scores(self, candidates: CandidateSpans) -> np.ndarray:
        """Return span scores indexed by (last token, length - 1, label)."""
        scores = np.full(
            (*candidates.allowed.shape, self.weights.shape[1]), _LOG_ZERO, np.float32
        )
        scores[candidates.allowed] = sum(
            self.weights.take(feature, axis=0) for feature in candidates.features
        )
        scores[:, 1:, OUTSIDE] = _LOG_ZERO
        return scores

    def _boundaries(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index of each token's end boundary and the initial DP table, padded before each sequence."""
        padding = len(self._lengths)
        table = np.tile(
            self.transitions[OUTSIDE].astype(np.float64),
            (bounds[-1] + padding * len(bounds), 1),
        )
        return np.arange(bounds[-1]) + padding * (segment_ids(bounds) + 1), table


def _logsumexp(log_values: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp along axis 1."""
    max_values = log_values.max(axis=1)
    return max_values + np.log(np.exp(log_values - max_values[:, None]).sum(axis=1))
