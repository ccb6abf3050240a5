"""A small convolutional network that classifies fixed-length windows of bytes.

The layers are a byte embedding, 1D convolutions of several widths, global max pooling with a ReLU,
and a softmax output.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
# Padding symbol for window positions past the end of the text.
PADDING = 256
# Includes the extra bytes that the widest filter needs at the last position.
WINDOW_SYMBOLS = WINDOW_BYTES + max(FILTER_WIDTHS) - 1
# Small enough for the activations to fit in the CPU cache.
WINDOWS_PER_MATMUL = 16

LEARNING_RATE = 0.02
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
GRADIENT_DECAY, SQUARE_DECAY = 0.9, 0.999


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row of symbols per start offset, padded from the matching end offset onward."""
    padded = np.concatenate([data, np.full(WINDOW_SYMBOLS, PADDING, np.int16)])
    symbols = sliding_window_view(padded, WINDOW_SYMBOLS)[starts]
    symbols[np.arange(WINDOW_SYMBOLS) >= (ends - starts)[:, None]] = PADDING
    return symbols


class ByteNetwork(NamedTuple):
    """The network weights. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ByteNetwork:
        fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * EMBEDDING_SIZE
        filter_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(size=(PADDING + 1, EMBEDDING_SIZE)) / 3,
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / np.sqrt(len(fan_in)),
            np.zeros(num_classes),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window from ``extract_windows``."""
        pooled = np.empty((len(windows), self.filters.shape[1]), self.filters.dtype)
        for start in range(0, len(windows), WINDOWS_PER_MATMUL):
            chunk = slice(start, start + WINDOWS_PER_MATMUL)
            pooled[chunk] = self._responses(_extract_patches(windows[chunk])).max(
                axis=0
            )
        return self._read_out(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute mean cross-entropy gradients, which flow only through max-pooled positions."""
        patches = _extract_patches(windows)
        rows = np.arange(len(windows))
        activations = self._responses(patches)
        features, logit_grad = self._read_out(activations.max(axis=0))
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        feature_grad = logit_grad @ self.output.T * (features > 0)

        max_patches = patches[activations.argmax(axis=0), rows[:, None]]
        inputs = self.embedding[max_patches].reshape(*feature_grad.shape, -1)
        filter_grad = np.einsum("wf,wfi->if", feature_grad, inputs) * (
            self.filters != 0
        )
        input_grad = (feature_grad[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        embedding_grad = [
            np.bincount(max_patches.ravel(), dim_grad, PADDING + 1)
            for dim_grad in input_grad.T
        ]
        return ByteNetwork(
            np.transpose(embedding_grad),
            filter_grad,
            feature_grad.sum(0),
            features.T @ logit_grad,
            logit_grad.sum(0),
        )

    def fit(
        self, next_batch: Callable[[], tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train in place on (windows, labels) batches with Adam and linear learning rate decay."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self] for _ in range(2)
        )
        for step in range(1, steps + 1):
            learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
            learning_rate *= np.sqrt(1 - SQUARE_DECAY**step) / (
                1 - GRADIENT_DECAY**step
            )
            gradients = self.gradients(*next_batch())
            for weight, gradient, m, v in zip(
                self, gradients, first_moments, second_moments
            ):
                m += (1 - GRADIENT_DECAY) * (gradient - m)
                v += (1 - SQUARE_DECAY) * (gradient**2 - v)
                weight -= learning_rate * m / (np.sqrt(v) + 1e-8)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        """Compute the convolution with one small matrix product per position.

        BLAS runs small products single-threaded, which avoids thread stalls when cores are busy.
        """
        return (
            self.embedding.take(patches, axis=0).reshape(*patches.shape[:2], -1)
            @ self.filters
        )

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return sliding patches of the maximum filter width, indexed by position and then window."""
    return sliding_window_view(windows, max(FILTER_WIDTHS), axis=1).transpose(1, 0, 2)
