"""The arithmetic that a task does on its share of the rows: a ReLU network, its gradient and Adam steps."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

Layers = Sequence[tuple[np.ndarray, np.ndarray]]

# Adam's decay rates and stabiliser (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8

# The weights and moments of a unit that never fires decay with every step. Near 1e-38 a float32 becomes subnormal,
# which processors multiply many times more slowly. Long before that it vanishes in the rounding of every sum.
_NEGLIGIBLE = 1e-32


@dataclass(frozen=True)
class NetworkSettings:
    """The shape of a network and how it is trained.

    The rows are dealt into ``shards`` that train side by side and are averaged after each epoch. Their number is part
    of the model's recipe, so nothing derives it from the data or the cluster: raise it with the table, to about one
    per million rows. With ``early_stopping`` a tenth of the rows is held out to choose the best epoch; without it all
    rows are fitted for ``max_epochs``. Tracking the fit error costs a forward pass per epoch.
    """

    hidden_layers: tuple[int, ...] = (32, 16)
    l2_penalty: float = 0.0005
    learning_rate: float = 0.001
    batch_size: int = 512
    max_epochs: int = 40
    patience: int = 10
    tolerance: float = 0.0001
    seed: int = 42
    shards: int = 8
    early_stopping: bool = True
    track_fit_error: bool = False

    def __post_init__(self):
        if min(self.shards, self.max_epochs, self.batch_size) < 1:
            raise ValueError("shards, max_epochs and batch_size must be positive")

    def shapes(self, inputs: int) -> list[tuple[int, int]]:
        """Inputs and outputs of each layer."""
        return list(pairwise((inputs, *self.hidden_layers, 1)))


def flatten(layers: Layers) -> np.ndarray:
    """All weights and biases as one vector."""
    return np.concatenate([part.ravel() for layer in layers for part in layer])


def unflatten(parameters: np.ndarray, shapes: Sequence[tuple[int, int]]) -> Layers:
    """Weights and bias of each layer, as views into the vector."""
    return [(matrix[:-1], matrix[-1]) for matrix in _matrices(parameters, shapes)]


def _matrices(
    parameters: np.ndarray, shapes: Sequence[tuple[int, int]]
) -> list[np.ndarray]:
    """Each layer's weights with its bias as a last row, as views into the vector."""
    parts = np.split(
        parameters,
        np.cumsum([(inputs + 1) * outputs for inputs, outputs in shapes])[:-1],
    )
    return [
        part.reshape(inputs + 1, outputs)
        for part, (inputs, outputs) in zip(parts, shapes)
    ]


def initial_parameters(inputs: int, settings: NetworkSettings) -> np.ndarray:
    """Random hidden layers (Glorot and Bengio, 2010) under an output layer of zeros.

    Returns are small, so a random output layer would spend most of the epochs unlearning its own noise.
    """
    random = np.random.default_rng(settings.seed)
    *hidden, (last_width, _) = settings.shapes(inputs)
    parts = [
        random.uniform(-1, 1, (rows + 1) * columns) * np.sqrt(6 / (rows + columns))
        for rows, columns in hidden
    ]
    return np.concatenate([*parts, np.zeros(last_width + 1)])


def activations(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    """The inputs followed by the output of every layer; the last is the prediction, in one column.

    The outputs are stored column by column: layers are narrow, and NumPy is fast along the long axis.
    """
    values = [inputs]
    zeros = np.zeros(len(inputs), inputs.dtype)
    for weights, bias in layers:
        output = weights.T @ values[-1].T
        output += bias[:, None]
        if len(values) < len(layers):
            np.maximum(output, zeros, out=output)
        values.append(output.T)
    return values


class _Backpropagation:
    """Gradients at the current value of ``parameters`` for mini-batches of one size, in arrays that are reused."""

    def __init__(
        self,
        parameters: np.ndarray,
        shapes: Sequence[tuple[int, int]],
        rows: int,
        l2_penalty: float,
    ):
        def filled(units: int, value: float) -> np.ndarray:
            # Unlike NumPy's own memory, Arrow's begins on a cache line, which vector instructions need for full speed.
            numbers = np.frombuffer(
                pa.allocate_buffer(units * rows * parameters.itemsize), parameters.dtype
            )
            numbers.fill(value)
            return numbers.reshape(units, rows)

        self._parameters = parameters
        self._matrices = _matrices(parameters, shapes)
        self._slope = np.zeros_like(parameters)
        self._penalties = np.zeros_like(parameters)
        self._slopes = unflatten(self._slope, shapes)
        for penalties, _ in unflatten(self._penalties, shapes):
            penalties.fill(l2_penalty)
        # Under each layer's inputs lies a row of ones, so that the product with its matrix adds the bias.
        self._extended = [filled(inputs + 1, 1) for inputs, _ in shapes]
        self._values = [extended[:-1] for extended in self._extended]
        self._zeros = [filled(outputs, 0) for _, outputs in shapes[:-1]]
        self._errors = [filled(outputs, 0) for _, outputs in shapes[:-1]]

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """The gradient on one mini-batch. The next call overwrites it."""
        self._values[0][:] = inputs.T
        for matrix, below, output, zeros in zip(
            self._matrices, self._extended, self._values[1:], self._zeros
        ):
            np.maximum(np.matmul(matrix.T, below, out=output), zeros, out=output)
        error = self._matrices[-1][:-1].T @ self._values[-1]
        error += self._matrices[-1][-1, 0]
        error -= targets
        for layer in reversed(range(len(self._values))):
            below, (weight_slopes, bias_slopes) = (
                self._values[layer],
                self._slopes[layer],
            )
            weight_slopes[:] = (error @ below.T).T
            np.add.reduce(error, axis=1, out=bias_slopes)
            if layer:
                error = np.dot(
                    self._matrices[layer][:-1], error, out=self._errors[layer - 1]
                )
                # These outputs have served, so their place takes the slope of the ReLU.
                below[:] = (below > 0).view(np.uint8)
                error *= below
        self._slope += self._penalties * self._parameters
        self._slope /= len(inputs)
        return self._slope


def gradient(
    layers: Layers, inputs: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Gradient of (squared errors + l2_penalty * squared weights) / (2 * rows), in the order of ``flatten``."""
    shapes = [weights.shape for weights, _ in layers]
    return _Backpropagation(flatten(layers), shapes, len(inputs), l2_penalty).gradient(
        inputs, targets
    )


class Adam:
    """Trains ``state`` in place. Its rows are the parameters and the running mean and mean square of their gradient."""

    def __init__(self, state: np.ndarray, inputs: int, settings: NetworkSettings):
        self._state, self._settings = state, settings
        shapes = settings.shapes(inputs)
        self._for_rows = cache(
            lambda rows: _Backpropagation(state[0], shapes, rows, settings.l2_penalty)
        )

    def fit(self, steps: int, inputs: np.ndarray, targets: np.ndarray) -> int:
        """Take one step per mini-batch, and return the new number of steps."""
        (parameters, mean, square), settings = self._state, self._settings
        for start in range(0, len(inputs), settings.batch_size):
            stop = min(start + settings.batch_size, len(inputs))
            slope = self._for_rows(stop - start).gradient(
                inputs[start:stop], targets[start:stop]
            )
            steps += 1
            mean += (1 - _MEAN_DECAY) * (slope - mean)
            square += (1 - _SQUARE_DECAY) * (slope * slope - square)
            rate = (
                settings.learning_rate
                * (1 - _SQUARE_DECAY**steps) ** 0.5
                / (1 - _MEAN_DECAY**steps)
            )
            parameters -= rate * mean / (np.sqrt(square) + _EPSILON)
        self._state *= np.abs(self._state) >= _NEGLIGIBLE
        return steps
