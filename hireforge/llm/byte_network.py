"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling
and a hidden layer. Mean pooling over all chunks produces one probability, so every part of a document has equal
weight regardless of document length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hireforge.llm.arrays import (
    sizes_to_bounds,
    segment_ids,
    segment_positions,
    segment_sums,
)

CHUNK_BYTES = 128

_KERNEL_WIDTH = 6
_EMBEDDING_DIM = 8
_NUM_FILTERS = 32
_HIDDEN_DIM = 32
# This overlap ensures that every kernel-width window is fully contained in some chunk.
_STRIDE = CHUNK_BYTES - _KERNEL_WIDTH + 1
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_CHUNKS_PER_STEP = 32


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of chunks. A text's last chunk is end-aligned; short or empty texts get one padded chunk."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    byte_offsets = sizes_to_bounds([len(text) for text in padded])
    bounds = sizes_to_bounds(1 - (CHUNK_BYTES - np.diff(byte_offsets)) // _STRIDE)
    text_ids = segment_ids(bounds)
    starts = np.minimum(
        byte_offsets[text_ids] + segment_positions(bounds) * _STRIDE,
        byte_offsets[text_ids + 1] - CHUNK_BYTES,
    )
    data = np.frombuffer(b"".join(padded).ljust(CHUNK_BYTES), np.uint8)
    return sliding_window_view(data, CHUNK_BYTES)[starts], bounds


class ByteNetwork:
    """Byte-level CNN binary classifier. An untrained network predicts 0.5 for every text."""

    def __init__(self, seed: int = 0) -> None:
        self._chance = np.random.default_rng(seed)
        self.parameters = {
            "embedding": self._random(256, _EMBEDDING_DIM, spread=1.0),
            "filters": self._random(
                _KERNEL_WIDTH * _EMBEDDING_DIM, _NUM_FILTERS, spread=0.1
            ),
            "hidden": self._random(_NUM_FILTERS, _HIDDEN_DIM, spread=0.1),
            "hidden_bias": np.zeros(_HIDDEN_DIM, np.float32),
            "output": np.zeros(_HIDDEN_DIM, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def probabilities(self, chunks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(chunks), _NUM_FILTERS), np.float32)
        for start in range(0, len(chunks), _CHUNKS_PER_STEP):
            batch_slice = slice(start, start + _CHUNKS_PER_STEP)
            pooled[batch_slice] = self._responses(chunks[batch_slice]).max(axis=0)
        return self._head(pooled, bounds)[-1]

    def fit(
        self,
        chunks: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Minimize cross-entropy with Adam. Each mini-batch samples random texts and a few random chunks from each."""
        texts_per_step, chunks_per_text = 48, 5
        first_moments = {
            name: np.zeros_like(values) for name, values in self.parameters.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.parameters.items()
        }
        for step in range(1, steps + 1 if len(labels) else 0):
            text_ids = self._chance.integers(len(labels), size=texts_per_step)
            chunk_ids = self._chance.integers(
                bounds[text_ids], bounds[text_ids + 1], (chunks_per_text, len(text_ids))
            ).T.ravel()
            gradients = self.gradients(
                chunks[chunk_ids],
                np.arange(len(text_ids) + 1) * chunks_per_text,
                labels[text_ids],
            )
            step_size = (
                learning_rate
                * min(1.0, 2 * (1 - step / steps) + 0.02)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.parameters[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )

    def gradients(
        self, chunks: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients. Max pooling backpropagates only through each filter's argmax window."""
        params = self.parameters
        activations = self._responses(chunks)
        pooled = activations.max(axis=0)
        hidden, means, probabilities = self._head(pooled, bounds)
        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = (
            (grad_logits / np.diff(bounds))[segment_ids(bounds), None]
            * params["output"]
            * (1 - hidden**2)
        )
        grad_pooled = (grad_hidden @ params["hidden"].T).astype(pooled.dtype)

        max_positions = (activations == pooled).argmax(axis=0)
        windows = sliding_window_view(chunks, _KERNEL_WIDTH, axis=1)[
            np.arange(len(chunks))[:, None], max_positions
        ]
        # Accumulate by (byte value, filter, kernel position) to derive both the embedding and filter gradients.
        flat_indices = windows.astype(
            np.int64
        ) * _NUM_FILTERS * _KERNEL_WIDTH + np.arange(
            _NUM_FILTERS * _KERNEL_WIDTH
        ).reshape(
            _NUM_FILTERS, _KERNEL_WIDTH
        )
        grad_by_byte = np.bincount(
            flat_indices.ravel(),
            grad_pooled.repeat(_KERNEL_WIDTH),
            256 * _NUM_FILTERS * _KERNEL_WIDTH,
        ).reshape(256, -1)
        return {
            "embedding": grad_by_byte @ params["filters"].T.reshape(-1, _EMBEDDING_DIM),
            "filters": (grad_by_byte.T @ params["embedding"])
            .reshape(_NUM_FILTERS, -1)
            .T,
            "hidden": _centre_activations(pooled).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ means,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _random(self, *shape: int, spread: float) -> np.ndarray:
        return self._chance.normal(0.0, spread, shape).astype(np.float32)

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by (position, chunk, filter)."""
        embedded = (
            self.parameters["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, _KERNEL_WIDTH * _EMBEDDING_DIM, axis=1)[
            :, ::_EMBEDDING_DIM
        ].transpose(1, 0, 2)
        return (
            windows.reshape(-1, _KERNEL_WIDTH * _EMBEDDING_DIM)
            @ self.parameters["filters"]
        ).reshape(_STRIDE, -1, _NUM_FILTERS)

    def _head(
        self, pooled: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        params = self.parameters
        hidden = np.tanh(
            _centre_activations(pooled) @ params["hidden"] + params["hidden_bias"]
        )
        means = (
            segment_sums(hidden.astype(np.float64), bounds) / np.diff(bounds)[:, None]
        )
        return (
            hidden,
            means,
            0.5 + 0.5 * np.tanh((means @ params["output"] + params["output_bias"]) / 2),
        )


def _centre_activations(pooled: np.ndarray) -> np.ndarray:
    """Subtract the typical maximum activation of an untrained filter, so that the hidden layer starts unsaturated."""
    return pooled - 1.5
