"""Unsupervised training of word vectors from stem co-occurrence counts.

Each stem is represented by its positive pointwise mutual information (PPMI) with each *context*, and the PPMI matrix is
reduced by truncated SVD (Levy and Goldberg, 2014). The most frequent stems get dedicated contexts, and the rest are
hashed into shared ones. Every token therefore contributes, but PPMI rows have a bounded length: the vocabulary stays
distributed in a DataFrame, and the driver only decomposes a contexts-by-contexts matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.arrays import to_arrow, to_numpy
from tonemill.cluster import materialize, get_shuffle_partitions
from tonemill.operators.splits import SEED
from tonemill.operators.text import with_stems
from tonemill.operators.vectors import DIMENSION
from tonemill.training.sums import Totals, tree_aggregate

MAX_CONTEXTS = 4096

_WORDS_PER_CHUNK = 1024
# Components whose eigenvalue is below this fraction of the largest are treated as rounding noise.
_NOISE_THRESHOLD = 1e-10


@dataclass(frozen=True)
class VectorSettings:
    """Hyperparameters for training word vectors.

    Attributes:
        window: the size of the context window, in tokens on each side.
        own_contexts: the number of most frequent stems that get a dedicated context.
        shared_contexts: the number of hash buckets used as contexts for all other stems.
        seed: the seed of the hash that assigns stems to shared contexts.
    """

    dimension: int = DIMENSION
    window: int = 5
    own_contexts: int = 1024
    shared_contexts: int = 256
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.dimension, self.window, self.own_contexts, self.shared_contexts)
            < 1
        ):
            raise ValueError(
                "The dimension, the window and both numbers of contexts must be positive."
            )
        if not self.dimension <= self.contexts <= MAX_CONTEXTS:
            raise ValueError(
                f"There must be at least as many contexts as dimensions, and at most {MAX_CONTEXTS}."
            )

    @property
    def contexts(self) -> int:
        """The total number of contexts, which is the length of a PPMI row."""
        return self.own_contexts + self.shared_contexts


def train_word_vectors(
    cleaned_df: DataFrame, settings: VectorSettings = VectorSettings()
) -> DataFrame:
    """Return ``word``, ``occurrences`` and ``vector`` for every non-empty stem in the cleaned posts.

    Vectors are L2-normalized. A stem with no co-occurrences gets a zero vector. Null texts are ignored.
    """
    spark = cleaned_df.sparkSession
    num_partitions = get_shuffle_partitions(cleaned_df.sparkSession)
    stems_df = materialize(
        with_stems(cleaned_df).select(F.array_remove("stems", "").alias("stems"))
    )
    counts_df = (
        stems_df.select(F.explode("stems").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    vocab_df = materialize(counts_df)
    top_words = (
        vocab_df.orderBy(F.desc("occurrences"), "word")
        .limit(settings.own_contexts)
        .collect()
    )

    count_pairs = partial(
        _count_cooccurrences,
        settings,
        {row.word: index for index, row in enumerate(top_words)},
    )
    pairs_df = (
        stems_df.mapInArrow(count_pairs, "word string, context int, n bigint")
        .groupBy("word", "context")
        .sum("n")
    )
    by_word = (
        pairs_df.toDF("word", "context", "n")
        .repartition(num_partitions, "word")
        .groupBy("word")
    )
    cooccurrence_df = materialize(
        by_word.agg(F.collect_list(F.struct("context", "n")).alias("near"))
    )
    marginals = dict(
        cooccurrence_df.select(F.inline("near")).groupBy("context").sum("n").collect()
    )
    shares = np.array(
        [marginals.get(context, 0) for context in range(settings.contexts)]
    ) / max(sum(marginals.values()), 1)

    totals = tree_aggregate(
        cooccurrence_df,
        num_partitions,
        partial(_compute_gram_matrices, shares),
        8 * settings.contexts**2,
    )
    basis = _compute_svd_basis(
        totals.get("products", np.zeros((settings.contexts,) * 2)), settings.dimension
    )
    project = partial(_project_vectors, shares, spark.sparkContext.broadcast(basis))
    joined_df = vocab_df.join(
        cooccurrence_df.mapInArrow(project, "word string, vector array<float>"),
        "word",
        "left",
    )
    return joined_df.withColumn(
        "vector",
        F.coalesce(
            "vector", F.array_repeat(F.lit(0).cast("float"), settings.dimension)
        ),
    )


def _count_cooccurrences(
    settings: VectorSettings,
    own_contexts: dict[str, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the (stem, context) co-occurrence counts of each batch."""

    def hash_to_context(stem: str) -> int:
        stem_hash = int.from_bytes(
            blake2b(f"{settings.seed}:{stem}".encode(), digest_size=4).digest()
        )
        return settings.own_contexts + stem_hash % settings.shared_contexts

    for batch in batches:
        stems, post_indices = batch["stems"].flatten().dictionary_encode(), to_numpy(
            batch["stems"].value_parent_indices()
        )
        stem_contexts = [
            own_contexts.get(stem, hash_to_context(stem))
            for stem in stems.dictionary.to_pylist()
        ]
        codes = to_numpy(stems.indices).astype(np.int64)
        row_offsets = codes * settings.contexts
        contexts = np.array(stem_contexts, np.int64)[codes]
        pair_keys = []
        for distance in range(1, settings.window + 1):
            left = np.flatnonzero(post_indices[distance:] == post_indices[:-distance])
            pair_keys += [
                row_offsets[left] + contexts[left + distance],
                row_offsets[left + distance] + contexts[left],
            ]
        pair_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        stem_ids, context_ids = np.divmod(pair_keys, settings.contexts)
        yield pa.record_batch(
            {
                "word": stems.dictionary.take(stem_ids),
                "context": context_ids.astype(np.int32),
                "n": counts,
            }
        )


def _iter_ppmi_rows(
    shares: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield chunks of words with their PPMI rows. ``shares`` holds the marginal probability of each context."""
    for batch in batches:
        for start in range(0, len(batch), _WORDS_PER_CHUNK):
            words, cooccurrences = batch.slice(start, _WORDS_PER_CHUNK).columns
            word_indices = np.repeat(
                np.arange(len(words)), to_numpy(cooccurrences.value_lengths())
            )
            contexts, counts = map(to_numpy, cooccurrences.flatten().flatten())
            expected_counts = (
                np.bincount(word_indices, counts)[word_indices] * shares[contexts]
            )
            ppmi = np.zeros((len(words), len(shares)))
            ppmi[word_indices, contexts] = np.log(
                np.maximum(counts / expected_counts, 1)
            )
            yield words, ppmi


def _compute_gram_matrices(
    shares: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Totals]:
    return ({"products": ppmi.T @ ppmi} for _, ppmi in _iter_ppmi_rows(shares, batches))


def _compute_svd_basis(gram_matrix: np.ndarray, dimension: int) -> np.ndarray:
    """Return the top right singular vectors, scaled to weight each component by the square root of its singular value."""
    eigenvalues, eigenvectors = (
        array[..., ::-1][..., :dimension] for array in np.linalg.eigh(gram_matrix)
    )
    is_significant = eigenvalues > _NOISE_THRESHOLD * eigenvalues[0]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(dimension)]
    )
    return (
        eigenvectors
        * signs
        * is_significant
        * np.where(is_significant, eigenvalues, 1) ** -0.25
    )


def _project_vectors(
    shares: np.ndarray, basis: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for words, ppmi in _iter_ppmi_rows(shares, batches):
        vectors = ppmi @ basis.value
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors /= np.where(norms > _NOISE_THRESHOLD, norms, np.inf)
        yield pa.record_batch(
            {"word": words, "vector": to_arrow(vectors.astype(np.float32))}
        )
