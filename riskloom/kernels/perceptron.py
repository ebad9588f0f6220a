"""A multilayer perceptron with ReLU activations, and Adam updates over one block of rows.

Each row of a block holds the standardized features, followed by the label and the sample weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from riskloom.kernels.ranking import UniformBins, encode_label_groups

# Standard Adam decay rates for the first and second moments, and an epsilon to prevent division by zero.
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-7

# Flush-to-zero threshold: the L2 penalty keeps shrinking unused weights, and subnormal float arithmetic is very slow.
NEGLIGIBLE = 1e-12

PROBABILITY_BINS = 16_384
FORWARD_ROWS = 4_096


class TrainingConfig(NamedTuple):
    """Minibatch size, Adam learning rate, dropout rate per hidden layer, and L2 penalty on the hidden layers."""

    batch_rows: int
    rate: float
    dropout: Sequence[float]
    penalty: float


@dataclass(frozen=True)
class Perceptron:
    """Inputs are standardized by `centers` and `scales`. `parameters` holds each layer's weights and then biases."""

    centers: np.ndarray
    scales: np.ndarray
    widths: Sequence[int]
    parameters: np.ndarray

    @classmethod
    def initial(
        cls,
        centers: np.ndarray,
        scales: np.ndarray,
        hidden_widths: Sequence[int],
        seed: int,
    ) -> Perceptron:
        rng = np.random.default_rng(seed)
        widths = [len(centers), *hidden_widths, 1]
        parts = []
        for fan_in, fan_out in pairwise(widths):
            parts += [
                rng.normal(0, (2 / (fan_in + fan_out)) ** 0.5, fan_in * fan_out),
                np.zeros(fan_out),
            ]
        return cls(centers, scales, widths, np.concatenate(parts, dtype=np.float32))

    def _layers(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of `flat`, one matrix per layer with the biases in the last row."""
        ends = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.widths)]
        )
        return [
            part.reshape(-1, width)
            for part, width in zip(
                np.split(flat, ends[:-1]), self.widths[1:], strict=True
            )
        ]

    @property
    def squared_weights(self) -> float:
        """The sum of squared weights across the hidden layers."""
        return sum(
            np.square(layer[:-1], dtype=np.float64).sum()
            for layer in self._layers(self.parameters)[:-1]
        )

    def _forward(self, activations: np.ndarray) -> np.ndarray:
        *hidden_layers, output_layer = self._layers(
            self.parameters.astype(activations.dtype)
        )
        for layer in hidden_layers:
            activations = np.maximum(activations @ layer[:-1] + layer[-1], 0)
        return (activations @ output_layer[:-1] + output_layer[-1]).ravel()

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        return self._forward((vectors - self.centers) / self.scales)

    def outcomes(self, rows: np.ndarray) -> np.ndarray:
        """Return a block's probability histogram followed by its total log loss, indexed by [is_validation, label]."""
        chunks = np.array_split(rows[:, :-2], len(rows) // FORWARD_ROWS + 1)
        logits = np.concatenate(list(map(self._forward, chunks)), dtype=np.float64)
        labels = rows[:, -2]
        groups = encode_label_groups(labels, rows[:, -1])
        counts = UniformBins(0, 1, PROBABILITY_BINS).tally(
            0.5 + 0.5 * np.tanh(logits / 2), groups, 4
        )
        losses = np.bincount(groups, np.logaddexp(0, logits) - labels * logits, 4)
        return np.column_stack([counts, losses]).reshape(2, 2, -1)

    def gradient(
        self, rows: np.ndarray, config: TrainingConfig, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the gradient of the L2-regularized, weighted mean log loss with one sample of dropout masks."""
        layers = self._layers(self.parameters)
        activations = [rows[:, :-2]]
        keep_probs = [1 - p for p in config.dropout]
        for layer, keep_prob in zip(layers[:-1], keep_probs, strict=True):
            relu_output = np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0)
            activations.append(
                relu_output
                * (rng.random(relu_output.shape, np.float32) < keep_prob)
                / keep_prob
            )
        probabilities = 0.5 + 0.5 * np.tanh(
            (activations[-1] @ layers[-1][:-1] + layers[-1][-1]) / 2
        )
        error = (probabilities - rows[:, -2:-1]) * rows[:, -1:] / len(rows)
        gradient = np.empty_like(self.parameters)
        for layer_idx, layer_gradient in reversed(
            list(enumerate(self._layers(gradient)))
        ):
            weights = layers[layer_idx][:-1]
            layer_input = activations[layer_idx]
            layer_gradient[:-1] = (
                layer_input.T @ error
                + 2 * config.penalty * (layer_idx < len(keep_probs)) * weights
            )
            layer_gradient[-1] = error.sum(axis=0)
            if layer_idx:
                error = (
                    error @ weights.T * (layer_input > 0) / keep_probs[layer_idx - 1]
                )
        return gradient


class AdamState(NamedTuple):
    """Adam optimizer state: the network, moving averages of the gradient and squared gradient, and the step count."""

    network: Perceptron
    momentum: np.ndarray
    variance: np.ndarray
    steps: float

    @classmethod
    def at(cls, network: Perceptron) -> AdamState:
        return cls(
            network,
            np.zeros_like(network.parameters),
            np.zeros_like(network.parameters),
            0,
        )

    def descend(
        self, rows: np.ndarray, config: TrainingConfig, seed: Sequence[int]
    ) -> AdamState:
        """Shuffle the rows, take one Adam step per minibatch and return the updated state."""
        rng = np.random.default_rng(seed)
        steps = self.steps
        parameters, momentum, variance = np.stack(
            [self.network.parameters, self.momentum, self.variance]
        )
        network = replace(self.network, parameters=parameters)
        for minibatch in np.array_split(
            rng.permutation(len(rows)), -(-len(rows) // config.batch_rows)
        ):
            gradient = network.gradient(rows[minibatch], config, rng)
            steps = steps + 1
            momentum += (1 - MOMENTUM_DECAY) * (gradient - momentum)
            variance += (1 - VARIANCE_DECAY) * (np.square(gradient) - variance)
            step_size = (
                config.rate
                * (1 - VARIANCE_DECAY**steps) ** 0.5
                / (1 - MOMENTUM_DECAY**steps)
            )
            parameters -= step_size * momentum / (np.sqrt(variance) + EPSILON)
            parameters *= np.abs(parameters) > NEGLIGIBLE
        return AdamState(
            network, momentum * (np.abs(momentum) > NEGLIGIBLE), variance, steps
        )

    def weighted(self, weight: int) -> np.ndarray:
        """Flatten the state, append a 1 and scale by `weight`. Pass the sum of these vectors to `averaged`."""
        return weight * np.concatenate(
            [self.network.parameters, *self[1:3], [self.steps, 1]], dtype=np.float32
        )

    def averaged(self, weighted_sum: np.ndarray) -> AdamState:
        mean = weighted_sum / weighted_sum[-1]
        parameters, momentum, variance = mean[:-2].reshape(3, -1)
        return AdamState(
            replace(self.network, parameters=parameters),
            momentum,
            variance,
            float(mean[-2]),
        )
