"""The Adam optimiser (Kingma and Ba, 2015), for models trained in numpy."""

import numpy as np


class Adam:
    """Updates ``weights`` in place. The learning rate decays linearly to 10% of ``rate`` over ``steps`` updates."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        """Apply one update to each weight array named in ``gradients``."""
        learning_rate = self._rate * (1 - 0.9 * self._done / self._steps)
        self._done += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._done)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._done) / denominator
            )
