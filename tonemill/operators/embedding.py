"""Embedding table for sequence models, with vectors for the vocabulary, unknown words and padding."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.cluster import materialize, create_local_df
from tonemill.operators.vocabulary import filter_used_vectors, with_token_ids

MATRIX_SCHEMA = "token_id bigint, kind string, word string, vector array<float>"


@dataclass(frozen=True, eq=False)
class Embedding:
    """An embedding of V words with ids 0 to V-1 in code point order. The unknown id is V and the padding id is V+1.

    Attributes:
        words: a stored or materialized table of ``word`` and ``vector``, plus ``token_id`` if already assigned.
        size: the vocabulary size V.
        special: a two-row array holding the unknown and padding vectors.
    """

    words: DataFrame
    size: int
    special: np.ndarray

    @classmethod
    def for_corpus(
        cls, vectors_df: DataFrame, cleaned_df: DataFrame, stem: bool = True
    ) -> "Embedding":
        """Build an embedding from the pretrained vectors a corpus uses, with their mean for UNK and zeros for PAD."""
        words_df = materialize(
            filter_used_vectors(
                vectors_df.select("word", F.col("vector").cast("array<float>")),
                cleaned_df,
                stem,
            )
        )
        dimension_stats = (
            words_df.select(F.posexplode("vector"))
            .groupBy("pos")
            .agg(F.avg("col"), F.count("*"))
            .collect()
        )
        if not dimension_stats:
            raise ValueError(
                "The vocabulary is empty: no stem of the training posts has a pretrained vector."
            )
        _, mean, counts = zip(*sorted(dimension_stats))
        return cls(
            words_df, counts[0], np.array([mean, np.zeros(len(mean))], np.float32)
        )

    @classmethod
    def from_matrix(cls, matrix_df: DataFrame) -> "Embedding":
        """Build an embedding from a stored table of ``token_id``, ``word`` and ``vector``."""
        special_rows = sorted(
            matrix_df.filter(F.col("word").isNull())
            .select("token_id", "vector")
            .limit(3)
            .collect()
        )
        if len(special_rows) != 2:
            raise ValueError(
                "An embedding matrix needs exactly one unknown row and one padding row."
            )
        words_df = matrix_df.filter(F.col("word").isNotNull()).select(
            "word", "vector", "token_id"
        )
        return cls(
            words_df,
            special_rows[0].token_id,
            np.array([row.vector for row in special_rows], np.float32),
        )

    @property
    def dimension(self) -> int:
        """The embedding dimension."""
        return self.special.shape[1]

    @cached_property
    def numbered_words(self) -> DataFrame:
        """``words`` with a ``token_id`` column. Ids are assigned lazily because scoring does not need them."""
        return (
            self.words
            if "token_id" in self.words.columns
            else materialize(with_token_ids(self.words))
        )

    @property
    def matrix(self) -> DataFrame:
        """All V+2 rows: ``token_id``, ``kind`` (``word``, ``unk`` or ``pad``), ``word`` and ``vector``."""
        special_rows = [
            (self.size + i, kind, None, self.special[i])
            for i, kind in enumerate(("unk", "pad"))
        ]
        words_df = self.numbered_words.select(
            "token_id", F.lit("word").alias("kind"), "word", "vector"
        )
        return words_df.unionByName(
            create_local_df(words_df.sparkSession, special_rows, MATRIX_SCHEMA)
        )

    def with_vectors(self, states_df: DataFrame) -> "Embedding":
        """Return a copy whose vectors are the first ``dimension`` values of each ``token_id``'s ``state`` array."""
        vectors_df = states_df.select(
            "token_id",
            F.slice("state", 1, self.dimension).cast("array<float>").alias("vector"),
        )
        return Embedding.from_matrix(
            materialize(self.matrix.drop("vector").join(vectors_df, "token_id"))
        )

    def matrix_with_shift(self, baseline: "Embedding") -> DataFrame:
        """Return the matrix with ``shift``, each vector's Euclidean distance from its counterpart in ``baseline``."""
        joined_df = self.matrix.join(
            baseline.matrix.select("token_id", F.col("vector").alias("start")),
            "token_id",
        )
        squared_diffs = F.zip_with(
            "vector",
            "start",
            lambda current, initial: F.pow(current.cast("double") - initial, 2),
        )
        shift = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
        return joined_df.withColumn("shift", shift).drop("start")
