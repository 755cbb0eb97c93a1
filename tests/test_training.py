"""Tests for the training loops on a toy corpus, checked against a single-process reference implementation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import rows, session_settings
from tonemill.cluster import WORKERS
from tonemill.models.classifier import Classifier
from tonemill.models.networks import ConvNet, Perceptron, no_dropout
from tonemill.operators.evaluation import evaluate
from tonemill.training import embedding_state
from tonemill.training.adam import Adam, create_initial_state
from tonemill.training.minibatch import TrainingSettings
from tonemill.training.recipes import Recipe
from tonemill.training.shards import Examples

WORDS = ["bad", "day", "good", "not", "rain", "sun", "tail"]
VECTORS = np.random.default_rng(5).normal(size=(len(WORDS), 3)).astype(np.float32)
# The first dimension encodes only sentiment, so the labels are separable from mean-pooled vectors.
VECTORS[:, 0] = [-2, 0, 2, 0, 0, 0, 0]
SEQUENCE_LENGTH = 5
PERCEPTRON = Perceptron((4,), "tanh", 3)
CONVNET = ConvNet((1, 1, 2, 3), 3)
FAST_SETTINGS = TrainingSettings(
    epochs=4, learning_rate=0.03, l2=1e-3, dropout=0.1, batch_size=8
)
FINE_TUNE_RECIPE = Recipe(CONVNET, replace(FAST_SETTINGS, tune_embedding=True))


def _toy_posts() -> list[tuple]:
    rng, posts = np.random.default_rng(6), []
    for line_no in range(160):
        filler = rng.choice(
            ["day", "not", "rain", "sun", "unheard"], rng.integers(4)
        ).tolist()
        words = rng.permutation([*filler, "good" if line_no % 2 else "bad"])
        posts.append(
            (
                line_no,
                ["train", "train", "train", "val", "test"][line_no % 5],
                line_no % 2,
                " ".join(words),
            )
        )
    # The last word of the first edge case is in the vocabulary, but truncation keeps it out of every sequence.
    edge_cases = [
        (1, "good day day day day day tail"),
        (0, ""),
        (1, None),
        (2, "bad"),
        (None, "bad"),
    ]
    return posts + [
        (200 + i, "train", label, text) for i, (label, text) in enumerate(edge_cases)
    ]


POSTS = _toy_posts()
EXAMPLES = [
    (label, text.split(" "))
    for _, split, label, text in POSTS
    if split == "train" and label in (0, 1) and text is not None
]
LABELS = [label for label, _ in EXAMPLES]
EMBEDDING_MATRIX = np.vstack(
    [VECTORS, VECTORS.mean(axis=0, dtype=np.float64).astype(np.float32), np.zeros(3)]
)


@pytest.fixture(autouse=True)
def several_parts(monkeypatch):
    """Split the small test embedding into several partitions and checkpoint them within a short run."""
    monkeypatch.setattr(embedding_state, "_IDS_PER_PART", 2)
    monkeypatch.setattr(embedding_state, "_UPDATES_BETWEEN_CHECKPOINTS", 3)


def flatten_parameters(classifier: Classifier) -> np.ndarray:
    matrix = (
        [vector for *_, vector in rows(classifier.embedding.matrix)]
        if classifier.embedding
        else []
    )
    return np.append(classifier.weights, matrix)


def reference_loss(network, params: np.ndarray) -> float:
    """Compute the training loss from flat parameters: the weights, followed by the embedding matrix if any."""
    weights = params[: network.parameters]
    matrix = params[network.parameters :].reshape(-1, 3)
    token_ids = [
        [WORDS.index(word) if word in WORDS else len(WORDS) for word in words]
        for _, words in EXAMPLES
    ]
    if network == PERCEPTRON:
        lookup = np.vstack([VECTORS, np.zeros(3)])
        means = np.array([lookup[post].mean(axis=0) for post in token_ids], np.float32)
        return plain.cross_entropy(
            network.forward(weights, means, None, no_dropout).logits, LABELS
        )
    padded = [
        (post + [len(WORDS) + 1] * SEQUENCE_LENGTH)[:SEQUENCE_LENGTH]
        for post in token_ids
    ]
    return plain.cross_entropy(
        plain.convnet_logits(network, weights, matrix[padded]), LABELS
    )


def reference_gradient_descent(
    network, steps: int, learning_rate: float, l2: float
) -> list[np.ndarray]:
    """Return the parameters before and after each full-batch update, using finite-difference gradients."""
    initial_params = np.append(
        network.initial_weights(42), [] if network == PERCEPTRON else EMBEDDING_MATRIX
    )
    adam = plain.Adam(initial_params, learning_rate, l2)
    history = [adam.values]
    for _ in range(steps):
        adam.update(
            plain.numeric_gradient(
                lambda params: reference_loss(network, params), adam.values
            )
        )
        history.append(adam.values)
    return history


def test_epoch_assigns_each_row_once_and_cycles_scale_with_row_count(spark):
    settings = TrainingSettings(batch_size=5, workers=2, local_steps=10)
    assert list(map(settings.layout, (0, 1, 100, 400, 10**9))) == [
        (0, 0),
        (1, 1),
        (1, 10),
        (4, 10),
        (10**7, 10),
    ]
    df = spark.range(500).selectExpr(
        "id AS line_no", "if(id < 400, 'train', 'val') AS split", "1 AS label"
    )

    def read_shards(seed: int, epoch: int) -> list[list]:
        cycles = examples.dealt(seed, epoch, 4, settings.workers)
        return [
            cycle.read(worker).inputs.ravel().tolist()
            for cycle in cycles
            for worker in range(len(cycle))
        ]

    with Examples(
        df.withColumn("features", F.array(F.col("line_no").cast("float"))), "features"
    ) as examples:
        first_epoch = read_shards(1, 1)
        next_epoch = read_shards(1, 2)
        other_seed = read_shards(2, 1)
    for shards in (first_epoch, next_epoch, other_seed):
        assert (
            len(shards) == 8
            and sorted(sum(shards, [])) == list(range(400))
            and max(map(len, shards)) < 80
        )
    assert all(
        len(set(first_epoch[0]) & set(shard)) < 20 for shard in next_epoch + other_seed
    )


def test_learning_rate_warmup_multiplier_depends_only_on_worker_count():
    def rates(**options) -> list[float]:
        return [
            TrainingSettings(learning_rate=1, **options).adam.rate(step)
            for step in (1, 2, 5, 13, 29, 10**9)
        ]

    assert (
        rates(workers=32)
        == rates(workers=4, scale_rate=True)
        == rates(workers=1, scale_rate=True)
        == [1] * 6
    )
    assert rates(workers=16, scale_rate=True) == [1, 1.25, 2, 4, 4, 4]
    assert (
        rates(workers=32, scale_rate=True)
        == rates(workers=4000, scale_rate=True)
        == [1, 1.25, 2, 4, 8, 8]
    )


def test_adam_updates_follow_warmup_schedule():
    adam = Adam(0.01, 0.1, growth=2)
    state = create_initial_state(np.ones(3))
    expected = plain.Adam(np.ones(3), 0, 0.1)
    for step, rate in enumerate([0.01, 0.0125, 0.015, 0.0175, 0.02, 0.02], 1):
        gradient, expected.learning_rate = np.sin(step * np.arange(3)), rate
        adam.update(state, step, gradient)
        expected.update(gradient)
    np.testing.assert_allclose(state[0], expected.values)


def test_recipe_uses_session_worker_count_only_when_configured(spark):
    assert FINE_TUNE_RECIPE.for_session(spark) == FINE_TUNE_RECIPE
    for conf_value, workers in [
        (32, 32),
        ("cores", spark.sparkContext.defaultParallelism),
    ]:
        with session_settings(spark, {WORKERS: conf_value}):
            assert FINE_TUNE_RECIPE.for_session(spark).settings == replace(
                FINE_TUNE_RECIPE.settings, workers=workers, scale_rate=True
            )


@pytest.mark.parametrize(
    "wrong",
    [{"epochs": 0}, {"dropout": 1}, {"learning_rate": 0}, {"l2": -1}, {"workers": 0}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        TrainingSettings(**wrong)
