"""SentencePiece segmentation using a Viterbi search vectorized across words of equal length.

At each position, the hashes of all substrings ending there are looked up in the sorted piece hashes, and a per-word
argmax stores the best piece as a backpointer.

In a unigram model, a piece's score is its log probability. A BPE model ranks merges instead, and summing ranks would
produce ids the model was never trained on. However, the BPE segmentation is the only one in which every adjacent pair
is compatible, i.e. unchanged when re-encoded on its own (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Scoring transitions 0 for compatible pairs and negative infinity otherwise therefore reproduces BPE exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from hireforge.llm.arrays import GOLDEN_GAMMA, sizes_to_bounds, find, runs

UNKNOWN_PIECE = -1
"""Sentinel for a single out-of-vocabulary character. Indexes the last row of each per-piece table."""

# A unigram model scores an unknown character this far below its rarest piece.
_UNKNOWN_PENALTY = 10.0
_CHARACTERS_PER_STEP = 1 << 17
_VERDICT_BITS = 20
# The stride has many divisors so that windows over a repeated piece usually stay aligned with its boundaries.
_WINDOW_STRIDE, _WINDOW_OVERLAP = 480, 64
_WINDOW = _WINDOW_STRIDE + _WINDOW_OVERLAP


class PieceLattice:
    """Segments words using a model's piece scores. `pieces` lists the reachable pieces in index order."""

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        histories = {
            piece: _merge_history(piece, scores) if merges else [] for piece in scores
        }
        keys = {
            piece: _key(piece)
            for piece, history in histories.items()
            if history is not None
        }
        self.pieces = sorted(keys, key=keys.get)
        self._keys = np.array([keys[piece] for piece in self.pieces], np.uint64)
        self._sizes = np.array([*map(len, self.pieces), 1])
        self._longest = int(self._sizes.max())
        self._scores = np.array([*map(scores.get, self.pieces), -np.inf], np.float32)
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._merges = merges
        if merges:
            self._store_histories([histories[piece] for piece in self.pieces])

    def segment(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment a ragged array of code points. Return the pieces and the index of each piece's last character."""
        lengths = np.diff(bounds)
        pieces = np.empty(len(code_points), np.int64)
        is_last = np.zeros(len(code_points), bool)
        for word_idx in np.flatnonzero(self._merges & (lengths > 2 * _WINDOW)):
            word_slice = slice(bounds[word_idx], bounds[word_idx + 1])
            if self._splice_windows(
                code_points[word_slice], pieces[word_slice], is_last[word_slice]
            ):
                lengths[word_idx] = 0

        by_length = np.argsort(lengths)
        batch_ids = sizes_to_bounds(lengths[by_length])[1:] // _CHARACTERS_PER_STEP
        for rows in runs(lengths[by_length] + batch_ids):
            words = by_length[rows]
            positions = np.arange(lengths[words[0]])[:, None] + bounds[words]
            pieces[positions] = backpointers = self._search(code_points[positions])
            is_last[positions] = self._trace_back(backpointers)
        return pieces[is_last], np.flatnonzero(is_last)

    def _splice_windows(
        self, code_points: np.ndarray, pieces: np.ndarray, is_last: np.ndarray
    ) -> bool:
        """Segment a very long word as a batch of overlapping windows. Return whether their paths could be spliced.

        Two paths are spliced where they have the same piece at the same position, so adjacent pairs stay compatible.
        """
        offset = covered_end = 0
        spliced = 1
        while covered_end < len(code_points):
            size = min(_WINDOW, len(code_points) - offset)
            limit = min(4 * spliced, _CHARACTERS_PER_STEP // _WINDOW)
            starts = np.array(
                range(offset, len(code_points) - size + 1, _WINDOW_STRIDE)[:limit]
            )
            backpointers = self._search(code_points[starts + np.arange(size)[:, None]])
            spliced = 0
            for start, pointers, on_path in zip(
                starts, backpointers.T, self._trace_back(backpointers).T, strict=True
            ):
                word_overlap = slice(start, covered_end)
                window_overlap = slice(covered_end - start)
                common = (
                    is_last[word_overlap]
                    & on_path[window_overlap]
                    & (pieces[word_overlap] == pointers[window_overlap])
                )
                if covered_end and not common.any():
                    break
                split = common.argmax() if covered_end else 0
                covered_end = start + size
                spliced = spliced + 1
                (
                    pieces[start + split : covered_end],
                    is_last[start + split : covered_end],
                ) = (pointers[split:], on_path[split:])
            if not spliced:
                return False
            offset = (
                covered_end
                - _WINDOW_OVERLAP
                + is_last[covered_end - _WINDOW_OVERLAP : covered_end].argmax()
                + 1
            )
        return True

    def _search(self, code_points: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass. Return the last piece of the best path to each (position, word) entry."""
        length, num_words = code_points.shape
        words = np.arange(num_words)
        code_points = code_points.astype(np.uint64)
        best = np.zeros((length + 1, num_words), np.float32)
        last = np.full((length + 1, num_words), UNKNOWN_PIECE)
        hashes = np.zeros((min(length, self._longest) + 1, num_words), np.uint64)
        for end in range(1, length + 1):
            width = min(end, self._longest)
            hashes[1 : width + 1] = hashes[:width] * GOLDEN_GAMMA + (
                code_points[end - 1] + 1
            )
            candidates = find(self._keys, hashes[1 : width + 1])
            path_scores = best[end - width : end][::-1] + self._step_scores(
                last[end - width : end][::-1], candidates
            )
            best_idx = path_scores.argmax(axis=0)
            best[end], last[end] = (
                path_scores[best_idx, words],
                candidates[best_idx, words],
            )
        return last[1:]

    def _step_scores(self, before: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        scores = self._scores[candidates]
        scores[0, candidates[0] == UNKNOWN_PIECE] = self._unknown_score
        if self._merges:
            is_valid = scores > -np.inf
            scores[is_valid] = np.where(
                self._stay_apart(before[is_valid], candidates[is_valid]), 0.0, -np.inf
            )
        return scores

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        length, num_words = backpointers.shape
        on_path = np.zeros(backpointers.shape, bool)
        words = np.arange(num_words)
        pos = np.full(num_words, length - 1)
        while (active := pos >= 0).any():
            words, pos = words[active], pos[active]
            on_path[pos, words] = True
            pos = pos - self._sizes[backpointers[pos, words]]
        return on_path

    def _store_histories(self, histories: list[list[tuple[str, str, float]]]) -> None:
        piece_to_idx = {piece: idx for idx, piece in enumerate(self.pieces)}
        first_symbols, last_symbols, scores = zip(
            *(state for history in histories for state in history), strict=True
        )
        self._history_start = sizes_to_bounds([len(history) for history in histories])
        self._first = np.array(
            [piece_to_idx[symbol] for symbol in first_symbols], np.int32
        )
        self._last = np.array(
            [piece_to_idx[symbol] for symbol in last_symbols], np.int32
        )
        self._next_merge = np.array(scores, np.float32)
        self._shifts = GOLDEN_GAMMA ** self._sizes.astype(np.uint64)
        self._verdicts = None

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE re-encodes each pair as the same two pieces. Recent results are cached."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << _VERDICT_BITS, -1)
        keys = (left + 1) * len(self._sizes) + right + 1
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _VERDICT_BITS)).view(
            np.int64
        )
        entries = self._verdicts[slots]
        miss = np.flatnonzero(entries >> 1 != keys)
        if len(miss):
            entries[miss] = self._verdicts[slots[miss]] = keys[
                miss
            ] << 1 | self._replay(left[miss], right[miss])
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merge histories. Return True where no merge across their boundary takes priority."""
        compatible = np.ones(len(left), bool)
        pairs = np.flatnonzero((left != UNKNOWN_PIECE) & (right != UNKNOWN_PIECE))
        left = self._history_start[left[pairs]]
        right = self._history_start[right[pairs]]
        while len(pairs):
            last, first = self._last[left], self._first[right]
            cross_score = self._scores[
                find(
                    self._keys,
                    self._keys[last] * self._shifts[first] + self._keys[first],
                )
            ]
            left_score = self._next_merge[left]
            right_score = self._next_merge[right]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            compatible[pairs[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
        return compatible


def _key(piece: str) -> int:
    key, multiplier = 0, int(GOLDEN_GAMMA)
    for char in piece:
        key = (key * multiplier + ord(char) + 1) % (1 << 64)
    return key


def _merge_history(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]] | None:
    """Return (first symbol, last symbol, next merge score) per BPE state, or None if the piece is unreachable."""
    symbols, history = list(piece), []
    while all(symbol in scores for symbol in symbols):
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]
        history.append((symbols[0], symbols[-1], max(merge_scores, default=-np.inf)))
        if not merge_scores:
            return history
        best_idx = merge_scores.index(max(merge_scores))
        symbols[best_idx : best_idx + 2] = [symbols[best_idx] + symbols[best_idx + 1]]
    return None
