"""Link functions and an optimizer shared by the classifiers."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log odds of label 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """Adam optimizer (Kingma and Ba) with in-place updates and linear learning rate decay to zero over ``steps``.

    ``paces`` holds optional learning rate multipliers, either per parameter array or per element.
    """

    def __init__(
        self,
        parameters: list[np.ndarray],
        learning_rate: float,
        steps: int,
        paces: list | None = None,
    ):
        self.rate = learning_rate
        self.steps = steps
        self.taken = 0
        self.state = [
            (parameter, lr_scale, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter, lr_scale in zip(parameters, paces or [1] * len(parameters))
        ]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to each parameter."""
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for gradient, (parameter, lr_scale, first_moment, second_moment) in zip(
            gradients, self.state
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self.taken)) + 1e-8
            parameter -= (
                learning_rate
                * lr_scale
                * first_moment
                / (1 - 0.9**self.taken)
                / denominator
            )
