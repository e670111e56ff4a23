"""A small two-layer network in NumPy whose probabilities are calibrated by a temperature."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Network:
    """``probability`` maps rows of features to the probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def _logit(self, features: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.layers
        hidden = np.maximum((features - self.mean) / self.scale @ first + bias, 0)
        return hidden @ second + offset[0]

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logit(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 5_000, seed: int = 5) -> Network:
    """Trains by about ``steps`` steps of Adam on four fifths of the rows; the last fifth sets the temperature that minimises its log loss."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    tune, train = order[: len(order) // 5], order[len(order) // 5 :]
    x, y = features.astype(np.float64), labels.astype(np.float64)
    net = Network(x.mean(0), x.std(0) + 1e-6, [
        random.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
        random.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1),
    ])
    x = (x - net.mean) / net.scale
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in net.layers], 0
    for _ in range(max(1, steps * 128 // max(len(train), 128))):
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 128)):
            first, bias, second, offset = net.layers
            inner = np.maximum(x[rows] @ first + bias, 0)
            error = (_sigmoid(inner @ second + offset[0]) - y[rows]) / len(rows)
            back = np.outer(error, second) * (inner > 0)
            slopes = [x[rows].T @ back + 1e-4 * first, back.sum(0), inner.T @ error + 1e-4 * second, np.array([error.sum()])]
            step += 1
            for weight, slope, (m, v) in zip(net.layers, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                weight -= 0.003 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(tune):
        logit = net._logit(features[tune].astype(np.float64))
        loss = lambda t: np.mean(np.logaddexp(0, -np.where(y[tune] > 0, 1, -1) * logit / t))
        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net
