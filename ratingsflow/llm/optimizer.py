"""The Adam optimiser (Kingma and Ba, 2015)."""

from __future__ import annotations

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.99


class Adam:
    """Updates ``weights`` in place. ``damping`` is Adam's epsilon, which shrinks the steps for very small gradients."""

    def __init__(self, weights: np.ndarray, damping: float = 0.01):
        self.weights = weights
        self.damping = damping
        self.steps = 0
        self.decayed_sum = np.zeros_like(weights)
        self.decayed_squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        # The offset stops the moment estimates of unused weights from decaying into subnormal floats, which are slow.
        update = gradient + 1e-12
        self.decayed_sum *= _BETA1
        self.decayed_sum += update
        self.decayed_squares *= _BETA2
        self.decayed_squares += np.square(update, out=update)
        bias_correction1, bias_correction2 = (
            (1 - beta) / (1 - beta**self.steps) for beta in (_BETA1, _BETA2)
        )
        denominator = np.sqrt(self.decayed_squares, out=update)
        denominator += self.damping / bias_correction2**0.5
        np.divide(self.decayed_sum, denominator, out=update)
        update *= float(learning_rate) * bias_correction1 / bias_correction2**0.5
        self.weights -= update
