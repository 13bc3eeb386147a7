"""Small dense or convolutional neural networks trained with minibatch Adam.

Spark ML's multilayer perceptron does not support ReLU, dropout or convolutions. Minibatch updates are
sequential, and averaging independently trained replicas would lose rare classes. Each problem is therefore
trained in a single task on a bounded sample of its labeled rows. Scoring scales to any number of cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, zip_longest
from typing import NamedTuple

import numpy as np

from cellmill.models.training import Problem, Scorer, TrainingSet, make_scorer, softmax
from cellmill.settings import SEED

_KERNEL_WIDTH = 3
_EARLY_STOPPING_PATIENCE = 10
# Larger inputs are trained in float64 because their squared gradients could overflow float32.
_SINGLE_PRECISION_LIMIT = 1e6
# The Adam moments of an inactive unit decay into subnormal floats, which CPUs process much more slowly.
# They stop affecting the weights long before that, so they are periodically flushed to zero.
_NEGLIGIBLE_MEAN = 1e-30
_NEGLIGIBLE_SQUARE = 1e-33
_STEPS_PER_SWEEP = 32

BackwardFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class NetworkConfig(NamedTuple):
    """Settings for a ReLU network trained on log loss: convolutional layers (`filters`), then dense layers (`hidden`)."""

    hidden: tuple[int, ...]
    epochs: int
    filters: tuple[int, ...] = ()
    dropout: tuple[float, ...] = ()
    """Dropout rate applied after each layer during training."""
    batch_size: int = 32
    learning_rate: float = 1e-3
    penalty: float = 0.0
    min_progress: float = -math.inf
    """Training stops early after ten consecutive epochs that improve the best loss by less than this."""


def _affine(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, BackwardFn]:
    """Apply a dense layer whose bias is the last row of `weights`. `backward` returns the input and weight gradients."""

    def backward(gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return gradient @ weights[:-1].T, np.vstack(
            [inputs.T @ gradient, gradient.sum(axis=0)]
        )

    outputs = inputs @ weights[:-1]
    outputs += weights[-1]
    return outputs, backward


def _convolve_and_pool(
    inputs: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Apply a 1D convolution, then max pooling of size 2. Each row is flattened in channels-last order."""
    n_rows = len(inputs)
    channels = (len(weights) - 1) // _KERNEL_WIDTH
    signal = inputs.reshape(n_rows, -1, channels)
    length = (signal.shape[1] - _KERNEL_WIDTH + 1) // 2 * 2
    patches = np.stack(
        [signal[:, offset : offset + length] for offset in range(_KERNEL_WIDTH)], axis=2
    )
    conv_outputs, affine_backward = _affine(
        patches.reshape(n_rows * length, -1), weights
    )
    even, odd = conv_outputs[0::2], conv_outputs[1::2]

    def backward(gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        even_grad = gradient.reshape(even.shape) * (even >= odd)
        conv_grad = np.hstack(
            [even_grad, gradient.reshape(even.shape) - even_grad]
        ).reshape(conv_outputs.shape)
        patch_grad, weight_grad = affine_backward(conv_grad)
        signal_grad = np.zeros_like(signal)
        for offset in range(_KERNEL_WIDTH):
            signal_grad[:, offset : offset + length] += patch_grad.reshape(
                patches.shape
            )[:, :, offset]
        return signal_grad.reshape(n_rows, -1), weight_grad

    return np.maximum(even, odd).reshape(n_rows, -1), backward


def _pad_inputs(filters: tuple[int, ...], rows: np.ndarray) -> np.ndarray:
    """Zero-pad the rows if they are too short for the convolutional layers."""
    min_length = _KERNEL_WIDTH * (2 ** len(filters) - 1) + 1
    return np.pad(rows, [(0, 0), (0, max(0, min_length - rows.shape[1]))])


def initialize_layers(recipe: NetworkConfig, problem: Problem) -> list[np.ndarray]:
    """Initialize the layers with Glorot uniform weights and zero biases."""
    length = _pad_inputs(recipe.filters, np.empty((0, problem.n_features))).shape[1]
    channels = (1, *recipe.filters)
    for _ in recipe.filters:
        length = (length - _KERNEL_WIDTH + 1) // 2
    shapes = [(_KERNEL_WIDTH * n_in, n_out) for n_in, n_out in pairwise(channels)]
    shapes += pairwise([length * channels[-1], *recipe.hidden, problem.n_classes])
    rng = np.random.default_rng(SEED)
    layers = [rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape)) for shape in shapes]
    return [np.pad(layer, [(0, 1), (0, 0)]) for layer in layers]


def forward(
    recipe: NetworkConfig,
    layers: list[np.ndarray],
    values: np.ndarray,
    rng: np.random.Generator | None = None,
) -> tuple[np.ndarray, list[tuple[BackwardFn, np.ndarray | int]]]:
    """Return the logits and each layer's `backward` function and activation mask. Dropout applies only if `rng` is given."""
    tape = []
    for layer_index, (weights, dropout_rate) in enumerate(
        zip_longest(layers[:-1], recipe.dropout, fillvalue=0.0)
    ):
        values, backward = (
            _convolve_and_pool if layer_index < len(recipe.filters) else _affine
        )(values, weights)
        mask = (values > 0).astype(np.float32)
        if rng and dropout_rate:
            mask *= (rng.random(mask.shape, np.float32) >= dropout_rate) / np.float32(
                1 - dropout_rate
            )
        values = values * mask
        tape.append((backward, mask))
    logits, backward = _affine(values, layers[-1])
    return logits, [*tape, (backward, 1)]


def _predict_proba(
    recipe: NetworkConfig, layers: list[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    return softmax(forward(recipe, layers, _pad_inputs(recipe.filters, rows))[0])


def _unflatten_layers(
    flat_array: np.ndarray, shapes: list[tuple[int, int]]
) -> list[np.ndarray]:
    """Split a flat array into one reshaped view per layer."""
    parts = np.split(flat_array, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _epoch(
    recipe: NetworkConfig,
    state: np.ndarray,
    shapes: list[tuple[int, int]],
    epoch: int,
    rows: np.ndarray,
    labels: np.ndarray,
) -> float:
    """Run one Adam epoch and return the mean loss. `state` stacks the flat weights and both moments, updated in place."""
    rng = np.random.default_rng([SEED, epoch])
    loss = 0.0
    n_batches = math.ceil(len(rows) / recipe.batch_size)
    (weights, first_moment, second_moment), weight_grad = state, np.empty_like(state[0])
    layers = _unflatten_layers(weights, shapes)
    layer_grads = _unflatten_layers(weight_grad, shapes)
    for step, batch in enumerate(
        np.array_split(rng.permutation(len(rows)), n_batches), epoch * n_batches + 1
    ):
        logits, tape = forward(recipe, layers, rows[batch], rng)
        gradient = softmax(logits)
        label_indices = (np.arange(len(batch)), labels[batch])
        loss -= float(np.log(gradient[label_indices] + 1e-12).sum())
        gradient[label_indices] -= 1
        for layer_grad, (backward, mask) in zip(reversed(layer_grads), reversed(tape)):
            gradient, layer_grad[:] = backward(gradient * mask)
        if recipe.penalty:
            weight_grad += recipe.penalty * weights
        weight_grad /= len(batch)
        first_moment += 0.1 * (weight_grad - first_moment)
        second_moment += 0.001 * (weight_grad * weight_grad - second_moment)
        step_size = recipe.learning_rate * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        if step % _STEPS_PER_SWEEP == 0:
            first_moment *= np.abs(first_moment) > _NEGLIGIBLE_MEAN
            second_moment *= second_moment > _NEGLIGIBLE_SQUARE
    return loss / len(rows)


def _train(
    recipe: NetworkConfig, problem: Problem, rows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Train the network and return its layers as float64, so a cell's scores don't depend on the rest of its batch."""
    dtype = np.float32 if np.abs(rows).max() < _SINGLE_PRECISION_LIMIT else np.float64
    rows = _pad_inputs(recipe.filters, rows).astype(dtype)
    layers = initialize_layers(recipe, problem)
    weights = np.concatenate([layer.ravel() for layer in layers])
    shapes = [layer.shape for layer in layers]
    state = np.stack([weights, 0 * weights, 0 * weights]).astype(dtype)
    best_loss, n_stalled_epochs = math.inf, 0
    for epoch in range(recipe.epochs):
        loss = _epoch(recipe, state, shapes, epoch, rows, labels)
        best_loss, n_stalled_epochs = min(best_loss, loss), (
            n_stalled_epochs + 1 if best_loss - loss < recipe.min_progress else 0
        )
        if n_stalled_epochs == _EARLY_STOPPING_PATIENCE:
            break
    return _unflatten_layers(state[0].astype(float), shapes)


@dataclass(frozen=True)
class NeuralNetwork:
    """Neural network classifier built and trained according to a `NetworkConfig`."""

    recipe: NetworkConfig
    max_training_rows: int = 200_000
    """Above this many labeled rows, the largest classes are downsampled (see `TrainingSet.bounded`)."""

    def fit(self, training: TrainingSet) -> Scorer:
        models = training.fit_sequentially(
            partial(_train, self.recipe), self.max_training_rows
        )
        return make_scorer(partial(_predict_proba, self.recipe), models)
