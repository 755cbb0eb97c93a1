"""Forward and backward passes for the perceptron and convolutional network, run on one batch within a task.

A network object holds only the architecture. Its weights are stored as one flat vector, so broadcasting, aggregation
and optimization work the same way for both networks.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from tonemill.models.activations import ACTIVATIONS, Activation, sigmoid

CHUNK_ROWS = 1024

# Returns a multiplicative dropout mask for an array of the given shape.
Dropout = Callable[[tuple[int, ...]], np.ndarray | int]


def no_dropout(shape: tuple[int, ...]) -> int:
    """Return an identity mask, which disables dropout for inference."""
    return 1


class Gradient(NamedTuple):
    """Gradients of the weights and, if requested, of the word vectors at the indexes in ``rows``."""

    weights: np.ndarray
    rows: np.ndarray | None = None
    vectors: np.ndarray | None = None


class ForwardPass(NamedTuple):
    """Result of a forward pass. ``backward`` takes the logit gradients and whether to compute word vector gradients."""

    logits: np.ndarray
    backward: Callable[[np.ndarray, bool], Gradient]


class Network(ABC):
    """Base class for network architectures."""

    dimension: int

    @abstractmethod
    def layout(self) -> list[tuple[tuple[int, ...], int | np.ndarray]]:
        """Return the shape and fan-in of each tensor, ordered as in the flat weight vector."""

    @abstractmethod
    def forward(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        vectors: np.ndarray | None,
        dropout: Dropout,
    ) -> ForwardPass:
        """Run the forward pass on one batch, using the dtype of the weights."""

    @property
    def own_activation(self) -> Activation | None:
        """The custom activation function the network uses, if any."""
        return None

    @cached_property
    def parameters(self) -> int:
        """The number of weights and biases."""
        return sum(math.prod(shape) for shape, _ in self.layout())

    def tensors(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split the flat weight vector into views shaped according to :meth:`layout`."""
        tensors, start = [], 0
        for shape, _ in self.layout():
            tensors.append(weights[start : start + math.prod(shape)].reshape(shape))
            start += math.prod(shape)
        return tensors

    def initial_weights(self, seed: int) -> np.ndarray:
        """Sample initial weights and biases uniformly between -1 / sqrt(fan-in) and 1 / sqrt(fan-in)."""
        rng = np.random.default_rng(seed)
        return flatten(
            [
                rng.uniform(-1, 1, shape) / np.sqrt(fan_in)
                for shape, fan_in in self.layout()
            ]
        )

    def probabilities(
        self, weights: np.ndarray, inputs: np.ndarray, vectors: np.ndarray | None = None
    ) -> np.ndarray:
        """Predict the probability of label 1 for each input, in chunks and with dropout disabled."""
        logits = np.empty(len(inputs))
        for start in range(0, len(inputs), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            logits[chunk] = self.forward(
                weights, inputs[chunk], vectors, no_dropout
            ).logits
        # Floating-point error in a matrix product depends on row position. Round so identical posts get equal scores.
        return sigmoid(logits.round(10))


def flatten(tensors: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate tensors into one flat vector."""
    return np.concatenate([np.ravel(tensor) for tensor in tensors])


@dataclass(frozen=True)
class Perceptron(Network):
    """Fully connected layers on pooled features. Dropout precedes each hidden layer, but not the output unit."""

    hidden: tuple[int, ...] = (128, 32)
    activation: str | Activation = "relu"
    dimension: int = 200

    def __post_init__(self):
        if not self.hidden or min(self.hidden) < 1:
            raise ValueError(
                "A perceptron needs at least one hidden layer, and each needs a unit."
            )
        if not self.own_activation and self.activation not in ACTIVATIONS:
            names = ", ".join(ACTIVATIONS)
            raise ValueError(
                f"The activation must be one of {names} or an Activation, not {self.activation!r}."
            )

    @property
    def own_activation(self):
        return self.activation if isinstance(self.activation, Activation) else None

    def layout(self):
        sizes = pairwise([self.dimension, *self.hidden, 1])
        return [
            (shape, fan_in)
            for fan_in, fan_out in sizes
            for shape in ((fan_out, fan_in), (fan_out,))
        ]

    def forward(self, weights, inputs, vectors, dropout):
        custom_activation = self.own_activation
        activate, derivative = (
            (custom_activation, custom_activation.slope)
            if custom_activation
            else ACTIVATIONS[self.activation]
        )
        *hidden, output_matrix, output_bias = self.tensors(weights)
        activations, layer_cache = inputs.astype(weights.dtype, copy=False), []
        for matrix, bias in zip(hidden[::2], hidden[1::2]):
            mask = dropout(activations.shape)
            masked_inputs = activations * mask
            pre_activations = masked_inputs @ matrix.T + bias
            activations = activate(pre_activations)
            layer_cache.append(
                (matrix, mask, masked_inputs, pre_activations, activations)
            )

        def backward(d_logits, tune_vectors):
            gradients = [d_logits @ activations, d_logits.sum()]
            d_outputs = d_logits[:, None] * output_matrix
            for depth, (
                matrix,
                mask,
                masked_inputs,
                pre_activations,
                outputs,
            ) in reversed(list(enumerate(layer_cache))):
                d_pre_activations = d_outputs * derivative(pre_activations, outputs)
                gradients[:0] = [
                    d_pre_activations.T @ masked_inputs,
                    d_pre_activations.sum(axis=0),
                ]
                if depth:
                    d_outputs = d_pre_activations @ matrix * mask
            return Gradient(flatten(gradients))

        return ForwardPass(activations @ output_matrix[0] + output_bias, backward)


@dataclass(frozen=True)
class ConvNet(Network):
    """Convolutional filters over word vectors, followed by max-over-time pooling (Kim, 2014).

    Inputs are rows of indexes into ``vectors``. Padding is not masked. Dropout is applied to the pooled features.

    Attributes:
        widths: the kernel width of each filter, in ascending order.
    """

    widths: tuple[int, ...]
    dimension: int = 200

    @classmethod
    def of(
        cls, widths: Iterable[int] = (1, 2, 3, 4, 5), filters_per_width: int = 16
    ) -> "ConvNet":
        """Create a network with the same number of filters for each width."""
        return cls(tuple(sorted(list(widths) * filters_per_width)))

    def __post_init__(self):
        if (
            not self.widths
            or self.widths[0] < 1
            or list(self.widths) != sorted(self.widths)
        ):
            raise ValueError(
                "A convolutional network needs filters, with positive widths in ascending order."
            )

    @cached_property
    def _taps(self) -> tuple[np.ndarray, np.ndarray]:
        """The filter index and window offset of each tap. A tap holds a filter's weights for one window position."""
        filter_indexes = np.repeat(np.arange(len(self.widths)), self.widths)
        return filter_indexes, np.concatenate(
            [np.arange(width) for width in self.widths]
        )

    def layout(self):
        filter_of_tap, _ = self._taps
        fan_in = np.array(self.widths) * self.dimension
        num_filters = len(self.widths)
        taps_layout = (
            (len(filter_of_tap), self.dimension),
            fan_in[filter_of_tap, None],
        )
        return [
            taps_layout,
            ((num_filters,), fan_in),
            ((1, num_filters), num_filters),
            ((1,), num_filters),
        ]

    def forward(self, weights, inputs, vectors, dropout):
        taps, bias, output_matrix, output_bias = self.tensors(weights)
        filter_of_tap, offset_of_tap = self._taps
        windows = _Windows(inputs, len(vectors), self.widths[-1])

        # Compute the dot product of each tap and distinct word once; a window's response is a sum of these products.
        # An extra sentinel row of -inf masks out windows that extend past the end of a sequence.
        batch_vectors = vectors[windows.distinct].astype(weights.dtype, copy=False)
        products = np.empty((len(batch_vectors) + 1, len(taps)), weights.dtype)
        np.matmul(batch_vectors, taps.T, out=products[:-1])
        products[-1] = -np.inf
        responses = self._responses(products, windows)
        pooled = windows.running_maximum(responses)
        mask = dropout(pooled.shape)
        activations = np.maximum(pooled + bias, 0) * mask

        def backward(d_logits, tune_vectors):
            d_filters = d_logits[:, None] * output_matrix * mask * (activations > 0)
            argmax_starts = windows.first_to_reach(responses, pooled)
            flat_indexes = (windows.words * len(taps)).take(
                argmax_starts.take(filter_of_tap, axis=1) + offset_of_tap
            )
            flat_indexes += np.arange(len(taps))
            d_products = np.zeros((len(batch_vectors), len(taps)), weights.dtype)
            np.add.at(
                d_products.ravel(),
                flat_indexes.ravel(),
                d_filters.take(filter_of_tap, axis=1).ravel(),
            )
            d_weights = flatten(
                [
                    d_products.T @ batch_vectors,
                    d_filters.sum(axis=0),
                    d_logits @ activations,
                    d_logits.sum(),
                ]
            )
            return (
                Gradient(d_weights, windows.distinct, d_products @ taps)
                if tune_vectors
                else Gradient(d_weights)
            )

        return ForwardPass(activations @ output_matrix[0] + output_bias, backward)

    def _responses(self, products: np.ndarray, windows: "_Windows") -> np.ndarray:
        """Compute each filter's response to each window, summing each filter width in its own contiguous array."""
        words_by_offset = [
            windows.words[offset:].take(windows.starts)
            for offset in range(self.widths[-1])
        ]
        responses_by_width, end = [], 0
        for width, filters in groupby(self.widths):
            start, end = end, end + sum(filters)
            sums = products[:, start + width - 1 : end : width].take(
                words_by_offset[width - 1], axis=0
            )
            for offset in reversed(range(width - 1)):
                sums += products[:, start + offset : end : width].take(
                    words_by_offset[offset], axis=0
                )
            responses_by_width.append(sums)
        return np.hstack(responses_by_width)


class _Windows:
    """The sliding windows of a batch of sequences, excluding redundant padding windows.

    Windows within a sequence's trailing padding are identical, so only the first is kept. Windows are ordered by
    position and then by descending sequence length, so each time step operates on one contiguous block.

    Attributes:
        distinct: the distinct token indexes in the batch.
        words: the concatenated sequences as indexes into ``distinct``, each followed by a margin filled with the
            sentinel value ``len(distinct)``.
        starts: the start offset of each window in ``words``.
    """

    def __init__(self, inputs: np.ndarray, vocab_size: int, margin: int):
        batch_size, length = inputs.shape
        is_used = np.zeros(vocab_size, bool)
        local_indexes = np.empty(vocab_size, np.intp)
        is_used[inputs] = True
        self.distinct = np.flatnonzero(is_used)
        local_indexes[self.distinct] = np.arange(len(self.distinct))
        padded = np.full((batch_size, length + margin), len(self.distinct))
        padded[:, :length] = local_indexes.take(inputs)
        self.words = padded.ravel()

        last_position = -(inputs[:, ::-1] != inputs[:, -1:]).argmax(axis=1) % length
        longest_first = np.argsort(-last_position, kind="stable")
        self._rank = np.argsort(longest_first)
        self._line_starts = np.arange(batch_size) * padded.shape[1]
        positions, ranks = np.nonzero(
            np.arange(length)[:, None] <= last_position[longest_first]
        )
        self._sequences = longest_first[ranks]
        self.starts = self._line_starts[self._sequences] + positions
        block_starts = np.flatnonzero(ranks == 0)
        self._blocks = list(pairwise([*block_starts.tolist(), len(ranks)]))
        self._last_window = block_starts[last_position] + self._rank

    def running_maximum(self, responses: np.ndarray) -> np.ndarray:
        """Compute the cumulative maximum along each sequence in place, and return each sequence's overall maximum."""
        for (prev_start, _), (start, end) in pairwise(self._blocks):
            np.maximum(
                responses[prev_start : prev_start + end - start],
                responses[start:end],
                out=responses[start:end],
            )
        return responses[self._last_window]

    def first_to_reach(
        self, running_max: np.ndarray, final_max: np.ndarray
    ) -> np.ndarray:
        """Return the start offset in ``words`` of the first window to reach the maximum, per sequence and filter."""
        is_below_max = (running_max < final_max.take(self._sequences, axis=0)).view(
            np.uint8
        )
        argmax_positions = np.zeros(
            final_max.shape, np.min_scalar_type(len(self._blocks))
        )
        for start, end in self._blocks:
            counts = argmax_positions[: end - start]
            counts += is_below_max[start:end]
        return self._line_starts[:, None] + argmax_positions[self._rank]
