"""A small two-layer neural network calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 3e-3
_CALIBRATION_SHARE = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)
# Clip standardised inputs so that one out-of-distribution feature cannot dominate the prediction.
_MAX_DEVIATIONS = 6


@dataclass(frozen=True)
class MLPClassifier:
    """A binary classifier with standardised inputs, one hidden ReLU layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[-1]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the L2-regularised mean log loss, in the order of ``parameters``."""
        inputs, hidden, logits = self._layers(features)
        error = (_sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(error, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_error + _WEIGHT_DECAY * self.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * self.output_weights,
            error.sum(keepdims=True),
        ]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]

    def _layers(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs = np.clip(
            (features - self.centre) / self.scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias


def fit_mlp(
    features: np.ndarray,
    labels: np.ndarray,
    hidden: int = 32,
    steps: int = 3000,
    seed: int = 0,
) -> MLPClassifier:
    """Train on a stratified 80% split and fit the temperature on the remaining rows.

    If either class is missing, the network predicts the smoothed positive rate for every input.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    positive_idx = np.flatnonzero(labels == 1)
    negative_idx = np.flatnonzero(labels == 0)
    network = MLPClassifier(
        centre=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(0, 0.3 / np.sqrt(n_features), (n_features, hidden)),
        hidden_bias=np.zeros(hidden),
        output_weights=np.zeros(hidden),
        output_bias=np.log([(len(positive_idx) + 1) / (len(negative_idx) + 1)]),
    )
    if not len(positive_idx) or not len(negative_idx):
        return network
    network = replace(
        network, centre=features.mean(axis=0), scale=features.std(axis=0) + 1e-6
    )
    calibration_slice = slice(_CALIBRATION_SHARE - 1, None, _CALIBRATION_SHARE)
    calibration_idx = np.concatenate(
        [positive_idx[calibration_slice], negative_idx[calibration_slice]]
    )
    train_idx = np.setdiff1d(np.arange(len(labels)), calibration_idx)
    _train_with_adam(
        network, features, labels, rng.choice(train_idx, (steps, _BATCH_ROWS))
    )
    temperature = fit_temperature(
        network.logits(features[calibration_idx]), labels[calibration_idx]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss by grid search.

    Labels are smoothed as in Platt scaling to avoid overconfidence on small calibration sets.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train_with_adam(
    network: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    batches: np.ndarray,
) -> None:
    """Train the network in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in network.parameters]
    second_moments = [np.zeros_like(param) for param in network.parameters]
    for step, rows in enumerate(batches, 1):
        bias_correction = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        learning_rate = _LEARNING_RATE * bias_correction * (1 - step / len(batches))
        gradients = network.gradients(features[rows], labels[rows])
        for param, gradient, m, v in zip(
            network.parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
