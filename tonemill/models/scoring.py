"""Score cleaned posts. Features are built and consumed within the same task, so only the probability is returned."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tonemill.arrays import to_arrow, to_numpy
from tonemill.cluster import ship_package
from tonemill.models.classifier import Classifier
from tonemill.models.networks import Network
from tonemill.operators.features import (
    mean_vectors,
    padded_entries,
    build_vector_lookup,
)
from tonemill.operators.lookup import TokenMatches, WordLookup


class Scorer:
    """A classifier bound to its word vector lookup. Build it once and reuse it across DataFrames or batches.

    Args:
        pretrained: the word vectors a perceptron pools. Not needed if the classifier includes its own vectors, as
            convolutional classifiers always do.
    """

    def __init__(self, classifier: Classifier, pretrained: WordLookup | None = None):
        network = classifier.network
        weights = classifier.weights.astype(np.float64)
        embedding = classifier.embedding
        if pretrained is None and classifier.pretrained is not None:
            pretrained = build_vector_lookup(classifier.pretrained, classifier.stem)
        if embedding is not None:
            self.lookup = WordLookup(embedding.words, "vector", classifier.stem)
            self.kernel = partial(
                _score_sequences,
                network,
                weights,
                embedding.special,
                classifier.sequence_length,
            )
        elif pretrained is None or pretrained.width not in (None, network.dimension):
            raise ValueError(
                f"The perceptron needs pretrained vectors of width {network.dimension}."
            )
        else:
            self.lookup = pretrained
            self.kernel = partial(_score_pooled, network, weights)

    def score(
        self,
        cleaned_df: DataFrame,
        keep_cols: Sequence[str],
        output_col: str = "probability",
    ) -> DataFrame:
        """Return ``keep_cols`` and the probability of label 1, which is null where the ``cleaned`` column is null."""
        return self.lookup.apply(
            cleaned_df, self.kernel, output_col, DoubleType(), keep_cols
        )


class MultiScorer:
    """Apply several named scorers in a single scan.

    If any vocabulary is too large to broadcast, scorers with the same stemming setting throughout share one lookup,
    so that no post is materialized or shuffled twice.
    """

    def __init__(self, scorers: dict[str, Scorer]):
        lookups = [scorer.lookup for scorer in scorers.values()]
        if (
            all(lookup.fits for lookup in lookups)
            or len(lookups) == 1
            or len({lookup.stem for lookup in lookups}) > 1
        ):
            self._steps = [
                (scorer.lookup, {name: scorer.kernel})
                for name, scorer in scorers.items()
            ]
        else:
            self._steps = [
                (
                    WordLookup.joined(lookups),
                    {name: scorer.kernel for name, scorer in scorers.items()},
                )
            ]

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and one probability column per scorer, named after that scorer."""
        passthrough_cols = list(keep_cols)
        for step_no, (lookup, kernels) in enumerate(self._steps, 1):
            next_step_cols = (
                ["cleaned"]
                if step_no < len(self._steps) and "cleaned" not in keep_cols
                else []
            )
            df = lookup.apply_each(
                df, kernels, DoubleType(), passthrough_cols + next_step_cols
            )
            passthrough_cols += kernels
        return df


def score_sequences(
    rows: DataFrame, convnet: Classifier, token_ids: str = "token_ids"
) -> DataFrame:
    """Add ``probability`` to rows with precomputed token id sequences. Null sequences get a null probability.

    The ids are cast to strings and looked up as words, so the embedding matrix can be any size.
    """
    embedding = convnet.embedding
    id_vectors_df = embedding.matrix.select(
        F.col("token_id").cast("string").alias("word"), "vector"
    )
    id_text_df = rows.withColumn(
        "cleaned", F.array_join(F.col(token_ids).cast("array<string>"), " ")
    )
    return Scorer(
        replace(convnet, embedding=replace(embedding, words=id_vectors_df), stem=False)
    ).score(id_text_df, rows.columns)


def score_features(
    rows: DataFrame, perceptron: Classifier, features: str = "features"
) -> DataFrame:
    """Add ``probability`` to rows with precomputed pooled features. Null features get a null probability."""
    ship_package(rows.sparkSession)
    network = perceptron.network
    weights = perceptron.weights.astype(np.float64)

    @F.arrow_udf(DoubleType())
    def probability(vectors: pa.Array) -> pa.Array:
        scores = np.zeros(len(vectors))
        non_null_vectors = vectors.drop_null()
        inputs = to_numpy(non_null_vectors).reshape(
            len(non_null_vectors), network.dimension
        )
        scores[to_numpy(vectors.is_valid())] = network.probabilities(weights, inputs)
        return to_arrow(scores, vectors.is_null())

    return rows.withColumn("probability", probability(features))


def _score_pooled(
    network: Network, weights: np.ndarray, matches: TokenMatches
) -> np.ndarray:
    return network.probabilities(weights, mean_vectors(matches, network.dimension))


def _score_sequences(
    network: Network,
    weights: np.ndarray,
    special: np.ndarray,
    length: int,
    matches: TokenMatches,
) -> np.ndarray:
    vectors = np.vstack([matches.values.reshape(-1, network.dimension), special])
    return network.probabilities(weights, padded_entries(matches, length), vectors)
