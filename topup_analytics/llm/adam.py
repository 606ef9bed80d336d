"""The Adam optimiser for weights held as named numpy arrays."""

from __future__ import annotations

import numpy as np


class Adam:
    def __init__(self, weights: dict[str, np.ndarray], rate: float, steps: int):
        """The rate falls evenly to zero over ``steps``."""
        self._weights, self._rate, self._steps, self._step = weights, rate, steps, 0
        self._mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self._square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self._step += 1
        size = self._rate * (1 - self._step / (self._steps + 1))
        size *= np.sqrt(1 - 0.99**self._step) / (1 - 0.9**self._step)
        for k, g in gradients.items():
            self._mean[k] += 0.1 * (g - self._mean[k])
            self._square[k] += 0.01 * (g * g - self._square[k])
            self._weights[k] -= size * self._mean[k] / (np.sqrt(self._square[k]) + 1e-8)
