"""Follow-the-regularised-leader training of sparse linear models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class FtrlModel:
    """Weights of one or more linear outputs over hashed features.

    Each coordinate has its own learning rate; ``l1`` keeps rare features at
    exactly zero and ``l2`` bounds the others (together: elastic net).
    """

    def __init__(self, features: int, outputs: int, alpha: float = 0.3, beta: float = 1.0,
                 l1: float = 0.02, l2: float = 0.5):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.gradient_sum = np.zeros((features, outputs))
        self.square_sum = np.zeros((features, outputs))

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.gradient_sum[index], self.square_sum[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0.0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, index: np.ndarray, values: np.ndarray,
              error: Callable[[np.ndarray], np.ndarray]) -> None:
        """One update from one example; ``error`` maps raw outputs to their gradient."""
        w = self.weights(index)
        slope = values[:, None] * error(values @ w)[None, :]
        n = self.square_sum[index]
        rate = (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha
        self.gradient_sum[index] += slope - rate * w
        self.square_sum[index] = n + slope * slope


def softmax(raw: np.ndarray) -> np.ndarray:
    lifted = np.exp(raw - raw.max(axis=-1, keepdims=True))
    return lifted / lifted.sum(axis=-1, keepdims=True)


def sigmoid(raw: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(raw, -35.0, 35.0)))


def sparse_products(row: np.ndarray, index: np.ndarray, values: np.ndarray,
                    weights: np.ndarray, rows: int) -> np.ndarray:
    """Sum of value times weight for each row and output."""
    return np.stack([np.bincount(row, values * weights[index, k], minlength=rows)
                     for k in range(weights.shape[1])], axis=1)


def unit_rows(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """The values scaled so that each row has length one."""
    length = np.sqrt(np.bincount(row, values * values, minlength=rows))
    return values / np.maximum(length, 1e-12)[row]
