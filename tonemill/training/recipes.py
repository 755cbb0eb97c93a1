"""Presets that pair a network architecture with its training settings."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from tonemill.cluster import WORKERS
from tonemill.models.networks import ConvNet, Network, Perceptron
from tonemill.training.minibatch import TrainingSettings


@dataclass(frozen=True)
class Recipe:
    """A network and its training settings. The input dimension is taken from the corpus's word vectors."""

    network: Network
    settings: TrainingSettings = TrainingSettings()

    def untrained(self, dimension: int | None) -> tuple[Network, np.ndarray]:
        """Return the network, sized for the embedding ``dimension`` if known, and its seeded initial weights."""
        network = replace(self.network, dimension=dimension or self.network.dimension)
        return network, network.initial_weights(self.settings.seed)

    def adjusted(self, options: Mapping[str, Any]) -> "Recipe":
        """Return a copy with user overrides. Options that are None or do not apply to the network are ignored.

        Args:
            options: any settings field; ``hidden`` and ``activation``; ``widths`` and ``filters`` (per width).
        """
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        network = self.network
        if isinstance(network, ConvNet):
            widths = set(network.widths)
            filters_per_width = len(network.widths) // len(widths)
            network = ConvNet.of(
                overrides.get("widths", widths),
                overrides.get("filters", filters_per_width),
            )
        else:
            hidden = tuple(overrides.get("hidden", network.hidden))
            network = Perceptron(
                hidden, overrides.get("activation", network.activation)
            )
        settings = {
            name: overrides.get(name, value)
            for name, value in vars(self.settings).items()
        }
        return Recipe(network, TrainingSettings(**settings))

    def for_session(self, spark: SparkSession) -> "Recipe":
        """Apply ``spark.tonemill.workers`` (a number or ``cores``), if set, to a copy with learning rate scaling."""
        configured_workers = spark.conf.get(WORKERS, None)
        if configured_workers is None:
            return self
        workers = (
            spark.sparkContext.defaultParallelism
            if configured_workers == "cores"
            else int(configured_workers)
        )
        return replace(
            self, settings=replace(self.settings, workers=workers, scale_rate=True)
        )


# Quick ten-epoch runs: a good starting point for a large corpus.
QUICK_RECIPES = {
    "mlp": Recipe(Perceptron()),
    "cnn": Recipe(ConvNet.of()),
    "cnn_finetune": Recipe(ConvNet.of(), TrainingSettings(tune_embedding=True)),
}

# The three-model study: long, strongly regularized runs suited to tens of thousands of posts.
STUDY_RECIPES = {
    "mlp": Recipe(
        Perceptron(hidden=(128, 32), activation="tanh"),
        TrainingSettings(epochs=50, learning_rate=2e-4, l2=5e-4, dropout=0.0),
    ),
    "cnn": Recipe(
        ConvNet.of(widths=(1, 2, 3, 5, 10), filters_per_width=8),
        TrainingSettings(epochs=150, learning_rate=2e-5, l2=3e-3, dropout=0.1),
    ),
    "cnn_finetune": Recipe(
        ConvNet.of(widths=(1, 2, 3, 5, 10), filters_per_width=8),
        TrainingSettings(
            epochs=200, learning_rate=2e-5, l2=2e-3, dropout=0.25, tune_embedding=True
        ),
    ),
}
