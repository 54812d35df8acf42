"""A two-layer binary classifier in NumPy, calibrated with temperature scaling."""

import numpy as np
from numpy.typing import ArrayLike

_BATCH_SIZE = 256
_TRAINING_STEPS = 3000
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-4
# Group lasso strength, divided by the square root of the number of training rows when applied.
_SPARSITY = 0.1
# Prevents standardisation from amplifying near-constant features. Features lie between -1 and 1.
_MIN_FEATURE_SCALE = 0.03
# Every fifth row of each class is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class TwoLayerNetwork:
    """A network with standardised inputs, one ReLU hidden layer and one output logit, trained on 0/1 labels.

    Features with lower ``emphasis`` are regularised more strongly. Unless both classes are present, training is
    skipped and every prediction is the smoothed positive rate.
    """

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        hidden: int,
        seed: int,
        emphasis: ArrayLike = 1.0,
    ):
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        n_positives = labels.sum()
        self._center = np.zeros(n_features)
        self._scale = np.ones(n_features)
        self._weights = [
            rng.normal(0, np.sqrt(2 / n_features), (n_features, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            np.log([(n_positives + 1) / (len(labels) - n_positives + 1)]),
        ]
        self.temperature = 1.0
        if 0 < n_positives < len(labels):
            self._center = features.mean(axis=0)
            self._scale = (features.std(axis=0) + _MIN_FEATURE_SCALE) / emphasis
            is_held_out = np.zeros(len(labels), bool)
            for label in (0, 1):
                is_held_out[
                    np.flatnonzero(labels == label)[
                        _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
                    ]
                ] = True
            self._train(features[~is_held_out], labels[~is_held_out], rng)
            if is_held_out.any():
                self.temperature = fit_temperature(
                    self._forward(features[is_held_out])[2], labels[is_held_out]
                )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self._forward(features)[2] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._weights
        inputs = (features - self._center) / self._scale
        activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, activations, activations @ output_weights + output_bias

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise the cross-entropy with Adam, decaying the learning rate linearly to 0."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self._weights] for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            inputs, activations, logits = self._forward(features[batch_indices])
            errors = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            hidden_errors = np.outer(errors, self._weights[2]) * (activations > 0)
            gradients = [
                inputs.T @ hidden_errors,
                hidden_errors.sum(axis=0),
                activations.T @ errors,
                errors.sum(),
            ]

            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            # A group lasso penalty on each feature's weights suppresses features that only fit noise.
            hidden_weights = self._weights[0]
            gradients[0] += (
                _SPARSITY
                / np.sqrt(len(labels))
                * hidden_weights
                / np.linalg.norm(hidden_weights, axis=1, keepdims=True)
            )
            for weights, gradient, first_moment, second_moment in zip(
                self._weights, gradients, first_moments, second_moments
            ):
                gradient = gradient + _WEIGHT_DECAY * weights
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature (logit divisor) that minimises the cross-entropy.

    Labels are smoothed as in Platt scaling, so a perfectly classified sample does not lead to overconfidence.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    losses = [
        np.mean(np.logaddexp(0, logits / temp) - targets * logits / temp)
        for temp in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
