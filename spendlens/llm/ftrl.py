"""Logistic regression trained with FTRL-Proximal.

Based on McMahan et al., "Ad click prediction: a view from the trenches" (2013). Each coordinate has
its own learning rate, and its weight stays exactly zero until the magnitude of its accumulated
adjusted gradient (``z`` in the paper) exceeds the L1 penalty.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters. The per-coordinate learning rate is ``alpha / (beta + norm of past gradients)``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


class FtrlLearner:
    """Online FTRL-Proximal learner over ``n_features`` coordinates."""

    def __init__(self, n_features: int, params: FtrlParams) -> None:
        self._settings = params
        self._evidence = np.zeros(n_features)
        self._gradient_norms = np.zeros(n_features)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: bool) -> None:
        """Train on one sparse example, given its distinct non-zero ``indices`` and their values."""
        z = self._evidence[indices]
        norms = self._gradient_norms[indices]
        weights = self._weights(z, norms)
        gradients = (sigmoid(weights @ values) - label) * values
        new_norms = np.sqrt(norms * norms + gradients * gradients)
        proximal_term = (new_norms - norms) / self._settings.alpha * weights
        self._evidence[indices], self._gradient_norms[indices] = (
            z + gradients - proximal_term,
            new_norms,
        )

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the non-zero weights."""
        indices = np.flatnonzero(np.abs(self._evidence) > self._settings.l1)
        return indices, self._weights(
            self._evidence[indices], self._gradient_norms[indices]
        )

    def _weights(self, z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        params = self._settings
        soft_thresholded = z - np.clip(z, -params.l1, params.l1)
        return -soft_thresholded / ((params.beta + norms) / params.alpha + params.l2)
