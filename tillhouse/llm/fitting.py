"""Gradient descent utilities for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softplus(logits: np.ndarray) -> np.ndarray:
    """Compute ``-log(1 - sigmoid(logits))`` without overflow."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-softplus(-logits))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default decay rates. Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._state, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**self._steps)) + 1e-8)
            )
