"""Hidden-layer activations for the perceptron: three built-in functions, plus support for custom ones."""

import pkgutil
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

ElementWise = Callable[[np.ndarray], np.ndarray]

# Inputs used to validate a custom function and to compute the signature that identifies it in a saved model.
_PROBE_INPUTS = np.array([[-9.1, -2.3, -0.7, -0.1], [0.2, 0.9, 3.1, 8.3]])
_RELATIVE_STEP = 1e-6


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for large positive or negative inputs."""
    exp_neg_abs = np.exp(-np.abs(values))
    return np.where(values >= 0, 1, exp_neg_abs) / (1 + exp_neg_abs)


# Maps each built-in name to (function, derivative). The derivative takes the function's input and output.
ACTIVATIONS = {
    "relu": (lambda value: np.maximum(value, 0), lambda value, output: output > 0),
    "tanh": (np.tanh, lambda value, output: 1 - output * output),
    "sigmoid": (sigmoid, lambda value, output: output * (1 - output)),
}


class Activation:
    """A custom element-wise activation, accepted anywhere a built-in activation name is.

    It is serialized to the executors like a UDF, so lambdas work. A saved model contains no code: it stores only the
    name and a few sample outputs, so the same function must be supplied again when the model is loaded.

    Args:
        function: operates on a NumPy array or, more slowly, on a scalar.
        derivative: its derivative, in either form. If omitted, training uses central differences in double precision.

    Attributes:
        signature: the function's outputs at fixed probe inputs.
    """

    def __init__(
        self, name: str, function: Callable, derivative: Callable | None = None
    ):
        if not name or name in ACTIVATIONS:
            raise ValueError(
                f"An activation of your own needs a name other than {', '.join(ACTIVATIONS)}."
            )
        self.name = name
        self._given = (function, derivative)
        self._function = _validate_elementwise(name, function)
        self._derivative = derivative and _validate_elementwise(name, derivative)
        self.signature = self(_PROBE_INPUTS).ravel().tolist()

    @classmethod
    def imported(cls, name: str) -> "Activation":
        """Create an activation from a ``module:function`` import path."""
        return cls(name, pkgutil.resolve_name(name))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.asarray(self._function(values.copy()), values.dtype)

    def slope(self, values: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return the derivative at ``values``, with the same dtype."""
        if self._derivative:
            return np.asarray(self._derivative(values), values.dtype)
        step = _RELATIVE_STEP * np.maximum(np.abs(values), 1, dtype=np.float64)
        return (
            (self._function(values + step) - self._function(values - step)) / (2 * step)
        ).astype(values.dtype)

    def __reduce__(self):
        # Broadcast variables use the standard pickler, which cannot serialize lambdas or local functions.
        return _unpickle_activation, (cloudpickle.dumps((self.name, *self._given)),)

    def __repr__(self) -> str:
        return f"Activation({self.name!r}, {np.round(self.signature, 9).tolist()})"


def _unpickle_activation(pickled: bytes) -> Activation:
    return Activation(*cloudpickle.loads(pickled))


def _validate_elementwise(name: str, function: Callable) -> ElementWise:
    try:
        batch_outputs = function(_PROBE_INPUTS.copy())
    except (TypeError, ValueError):
        function = np.vectorize(function, otypes=[np.float64])
        batch_outputs = function(_PROBE_INPUTS)
    per_element_outputs = [
        function(np.array([[probe]])) for probe in _PROBE_INPUTS.ravel()
    ]
    is_valid = (
        np.shape(batch_outputs) == _PROBE_INPUTS.shape
        and np.isfinite(batch_outputs).all()
    )
    if not is_valid or not np.allclose(
        np.ravel(batch_outputs), np.ravel(per_element_outputs)
    ):
        raise ValueError(
            f"The activation {name} must give one finite value for each element, whatever the others are."
        )
    return function
