"""Loaders for the MLP and CNN models stored in the ``model_weights`` table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import run_concurrently, materialize
from tonemill.models.classifier import (
    MAX_UNITS,
    Classifier,
    convnet_from_units,
    perceptron_from_units,
)
from tonemill.models.scoring import Scorer
from tonemill.operators.embedding import Embedding
from tonemill.operators.text import with_cleaned_text
from tonemill.plans import inputs
from tonemill.sources.inputs import read_input

MODEL_NAMES = ("mlp", "cnn")


def _units(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    return read_input(spark, folder, "model_weights").filter(
        F.col("model_name") == model_name
    )


def load_perceptron(spark: SparkSession, folder: str) -> Classifier:
    """Load the ``mlp`` model with tanh hidden activations and all pretrained vectors."""
    classifier = perceptron_from_units(_units(spark, folder, "mlp"), "tanh")
    return replace(classifier, pretrained=inputs.vectors(spark, folder))


def load_convnet(spark: SparkSession, folder: str, embedding: Embedding) -> Classifier:
    """Load the ``cnn`` model with the given embedding."""
    return convnet_from_units(_units(spark, folder, "cnn"), embedding)


def get_filter_units(spark: SparkSession, folder: str) -> list[int]:
    """Return the ``unit_no`` of each ``cnn`` filter, sorted by kernel width to match the network's filter order."""
    filters_df = (
        _units(spark, folder, "cnn")
        .filter(F.col("layer_no") == 1)
        .orderBy(F.array_size("weights"), "unit_no")
    )
    return [
        row.unit_no for row in filters_df.select("unit_no").limit(MAX_UNITS).collect()
    ]


def materialize_cleaned_corpus(
    spark: SparkSession, folder: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Clean and materialize the corpus so that it can be reused for both building the embedding and scoring."""
    return materialize(
        with_cleaned_text(inputs.posts(spark, folder)).select(*keep_cols, "cleaned")
    )


def perceptron_scorer(spark: SparkSession, folder: str) -> Scorer:
    """Build a scorer for the ``mlp`` model with all pretrained vectors."""
    return Scorer(load_perceptron(spark, folder))


def convnet_scorer(spark: SparkSession, folder: str, corpus: DataFrame) -> Scorer:
    """Build a scorer for the ``cnn`` model with an embedding derived from the cleaned ``corpus``."""
    return Scorer(
        load_convnet(
            spark, folder, Embedding.for_corpus(inputs.vectors(spark, folder), corpus)
        )
    )


def load_scorers(
    spark: SparkSession, folder: str, corpus: DataFrame
) -> dict[str, Scorer]:
    """Load both scorers concurrently and return them keyed by model name."""
    builders = [
        partial(perceptron_scorer, spark, folder),
        partial(convnet_scorer, spark, folder, corpus),
    ]
    scorers = run_concurrently(spark, *builders)
    return dict(zip(MODEL_NAMES, scorers))
