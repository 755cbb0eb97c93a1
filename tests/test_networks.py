import math
import pickle

import numpy as np
import pytest

from tests import plain
from tonemill.models.activations import ACTIVATIONS, Activation, sigmoid
from tonemill.models.networks import ConvNet, Perceptron, no_dropout
from tonemill.training.adam import VALUES, Adam, create_initial_state
from tonemill.training.recipes import STUDY_RECIPES
from tonemill.training.tallies import compute_metrics, compute_confusion_stats

PAD = 6
SEQUENCES = np.array(
    [
        [0, 1, 2, 3, 4, 5],
        [5, *[PAD] * 5],
        [1, 1, 0, 2, PAD, PAD],
        [3] * 6,
        [2, 4, 0, 1, 1, 1],
    ]
)


def fixed_dropout(shape):
    return 2.0 * (np.random.default_rng(shape).random(shape) < 0.5)


def test_study_recipe_parameter_counts():
    assert [recipe.network.parameters for recipe in STUDY_RECIPES.values()] == [
        29_889,
        33_681,
        33_681,
    ]


def test_initial_weight_range_scales_with_fan_in():
    network = ConvNet((1, 4), 100)
    abs_kernel_weights = np.abs(network.tensors(network.initial_weights(1))[0])
    assert (
        0.09 < abs_kernel_weights[0].max() <= 0.1
        and 0.045 < abs_kernel_weights[1:].max() <= 0.05
    )


def test_convolution_matches_naive_sliding_window():
    network = ConvNet((1, 1, 2, 3, 6), 4)
    vectors = np.random.default_rng(0).normal(size=(7, 4))
    weights = network.initial_weights(0)
    expected = plain.convnet_logits(network, weights, vectors[SEQUENCES])
    np.testing.assert_allclose(
        network.forward(weights, SEQUENCES, vectors, no_dropout).logits, expected
    )


@pytest.mark.parametrize("dropout", [no_dropout, fixed_dropout])
@pytest.mark.parametrize("activation", ACTIVATIONS)
def test_perceptron_gradient(activation, dropout):
    rng = np.random.default_rng(1)
    network = Perceptron((5, 3), activation, 4)
    weights = network.initial_weights(1)
    features = rng.normal(size=(6, 4))
    d_logits = rng.normal(size=6)
    expected = plain.numeric_gradient(
        lambda w: network.forward(w, features, None, dropout).logits @ d_logits, weights
    )
    actual = network.forward(weights, features, None, dropout).backward(d_logits, False)
    np.testing.assert_allclose(actual.weights, expected, atol=1e-7)


@pytest.mark.parametrize("dropout", [no_dropout, fixed_dropout])
def test_convnet_gradient(dropout):
    rng = np.random.default_rng(2)
    network = ConvNet((1, 1, 2, 2, 3, 6), 3)
    weights = network.initial_weights(2)
    vectors = rng.normal(size=(9, 3))
    d_logits = rng.normal(size=5)

    def compute_objective(weights, vectors):
        return network.forward(weights, SEQUENCES, vectors, dropout).logits @ d_logits

    actual = network.forward(weights, SEQUENCES, vectors, dropout).backward(
        d_logits, True
    )
    d_vectors = np.zeros_like(vectors)
    d_vectors[actual.rows] = actual.vectors
    d_weights = plain.numeric_gradient(lambda w: compute_objective(w, vectors), weights)
    np.testing.assert_allclose(actual.weights, d_weights, atol=1e-7)
    np.testing.assert_allclose(
        d_vectors,
        plain.numeric_gradient(lambda v: compute_objective(weights, v), vectors),
        atol=1e-7,
    )


def test_max_pooling_finds_maximum_late_in_long_sequence():
    network = ConvNet((1, 2, 2, 2, 5), 3)
    vectors = np.random.default_rng(4).normal(size=(4, 3))
    weights = network.initial_weights(4)
    sequences = np.array([[0] * 290 + [1, 2, 1, 1, 2] + [3] * 5, [3] * 300])
    logits, backward = network.forward(weights, sequences, vectors, no_dropout)
    expected = plain.numeric_gradient(
        lambda v: np.sum(plain.convnet_logits(network, weights, v[sequences])), vectors
    )
    np.testing.assert_allclose(
        logits, plain.convnet_logits(network, weights, vectors[sequences])
    )
    np.testing.assert_allclose(backward(np.ones(2), True).vectors, expected, atol=1e-7)
    assert expected[1].any()


def test_adam_matches_reference_implementation():
    rng = np.random.default_rng(3)
    initial_weights = rng.normal(size=20)
    state = create_initial_state(initial_weights)
    reference_adam = plain.Adam(initial_weights, 0.01, 0.1)
    for step in range(1, 30):
        gradient = rng.normal(size=20) * np.logspace(-9, 0, 20)
        Adam(0.01, 0.1).update(state, step, gradient)
        reference_adam.update(gradient)
    np.testing.assert_allclose(state[VALUES], reference_adam.values, rtol=1e-10)


def test_executor_metrics_use_strict_threshold_and_clipped_loss():
    metrics = compute_metrics(
        compute_confusion_stats(
            np.array([0.9, 0.6, 0.5, 0.2, 0.8]), np.array([1, 0, 1, 0, 1])
        )
    )
    np.testing.assert_allclose(metrics, [0.432217, 0.6, 2 / 3, 2 / 3, 2 / 3], atol=1e-6)
    assert compute_metrics(
        compute_confusion_stats(sigmoid(np.array([-1e4])), np.array([1]))
    ).tolist() == [100, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "build",
    [lambda: Perceptron(()), lambda: Perceptron((4,), "step"), lambda: ConvNet((2, 1))],
)
def test_rejects_invalid_network_configs(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize(
    ("function", "derivative"),
    [
        (lambda x: x / (1 + abs(x)), lambda x: (1 + abs(x)) ** -2),
        (lambda x: x * sigmoid(x), lambda x: sigmoid(x) * (1 + x * sigmoid(-x))),
        (
            lambda x: x if x > 0 else math.expm1(x),
            lambda x: 1 if x > 0 else math.exp(x),
        ),
    ],
)
def test_numeric_activation_derivative_matches_analytic_derivative(
    function, derivative
):
    values = np.array([[-300, -2, -1e-3], [0, 0.5, 4000]], np.float32)
    analytic, numeric = (
        pickle.loads(pickle.dumps(Activation("own", function, derivative_fn)))
        for derivative_fn in (derivative, None)
    )
    assert numeric(values).dtype == numeric.slope(values, None).dtype == np.float32
    np.testing.assert_allclose(
        numeric.slope(values, None), analytic.slope(values, None), rtol=1e-5, atol=1e-9
    )


@pytest.mark.parametrize(
    ("name", "function"),
    [("relu", abs), ("sum", np.sum), ("centred", lambda x: x - x.mean()), ("", abs)],
)
def test_activation_rejects_invalid_name_or_non_elementwise_function(name, function):
    with pytest.raises(ValueError, match="activation"):
        Activation(name, function)
