"""Toxic document classifier that scores clauses with a finite-state grammar rather than individual words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.cluster import materialize
from tonemill.llm.labelled import fit_logistic, sample_labelled_docs
from tonemill.llm.tasks import prepare_workers, slice_by_bytes
from tonemill.llm.toxicity_grammar import ABUSE_GRAMMAR
from tonemill.llm.toxicity_lexicon import Lexicon
from tonemill.llm.words import Words

_EVIDENCE_FIELDS = ["total", "strongest", "tokens"]
# Prior intercept and feature weights, also used by the unfitted classifier.
_PRIOR_WEIGHTS = (-4.0, 3.0, 1.0, 1.0)
_PRIOR_STRENGTH = 1.0
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityClassifier:
    """A lexicon and logistic regression weights that map a document's clause scores to a probability.

    An unfitted classifier uses only the built-in English lexicon.
    """

    lexicon: Lexicon = Lexicon()
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityClassifier":
        """Learn insult terms (in any language) and weights from ``labels.toxic`` on up to ``max_examples`` documents.

        MinHash deduplication removes most near-duplicates, whose rare words would otherwise be learned as insults.
        Returns the unfitted classifier if there are no examples.
        """
        prepare_workers(docs.sparkSession)
        sample = sample_labelled_docs(docs, labels, "toxic", max_examples)
        by_minhash = sample.withColumn(
            "minhash", F.arrow_udf(_compute_minhash, "bigint")("text")
        ).groupBy("minhash", "label")
        examples = materialize(
            by_minhash.agg(
                F.min("doc_id").alias("doc_id"),
                F.min_by("text", "doc_id").alias("text"),
            )
        )
        lexicon = Lexicon.learn(examples)
        evidence_df = examples.select(
            "doc_id", "label", clause_evidence("text", lexicon).alias("evidence")
        )
        rows = (
            evidence_df.select("doc_id", "label", *_build_features(F.col("evidence")))
            .toArrow()
            .sort_by("doc_id")
        )
        features = np.column_stack([to_numpy(column) for column in rows.columns[2:]])
        weights = fit_logistic(
            features,
            to_numpy(rows["label"]),
            l2=_PRIOR_STRENGTH,
            prior=np.array(_PRIOR_WEIGHTS),
        )
        return cls(lexicon, tuple(weights.tolist()))

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace the column ``name`` with the probability that ``text`` is toxic. Requires no shuffle.

        The score depends only on the full text, so identical texts get identical scores. Null or empty text scores the
        same as any text with no abusive clause. All rows are kept, including duplicates; empty input gives empty output.
        """
        prepare_workers(docs.sparkSession)
        intercept, *weights = self.weights
        logit = sum(
            (
                weight * feature
                for weight, feature in zip(weights, _build_features(F.col(name)))
            ),
            F.lit(intercept),
        )
        return docs.withColumn(name, clause_evidence("text", self.lexicon)).withColumn(
            name, 1 / (1 + F.exp(-logit))
        )


def clause_evidence(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a struct of the summed clause score (``total``), the maximum (``strongest``) and the ``tokens`` count."""

    @F.arrow_udf(", ".join(f"{name} double" for name in _EVIDENCE_FIELDS))
    def match_clauses(texts: pa.Array) -> pa.Array:
        total_scores, max_scores, token_counts = np.zeros(
            (len(_EVIDENCE_FIELDS), len(texts))
        )
        for chunk in slice_by_bytes(texts):
            symbols, strengths, text_indices = lexicon.read(texts[chunk])
            clause_ends, scores = ABUSE_GRAMMAR.score_clauses(symbols, strengths)
            np.add.at(total_scores[chunk], text_indices[clause_ends], scores)
            np.maximum.at(max_scores[chunk], text_indices[clause_ends], scores)
            token_counts[chunk] = np.bincount(text_indices)
        return pa.StructArray.from_arrays(
            [total_scores, max_scores, token_counts], _EVIDENCE_FIELDS
        )

    return match_clauses(text)


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text. Two texts collide with probability equal to their Jaccard similarity."""
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    for chunk in slice_by_bytes(texts):
        shingles, text_indices = Words.of(texts[chunk]).shingles(_SHINGLE_WORDS)
        np.minimum.at(min_hashes[chunk], text_indices, shingles.view(np.int64))
    return pa.array(min_hashes)


def _build_features(evidence: Column) -> list[Column]:
    """Build log-scaled features: total abuse score, maximum clause score and length-normalized abuse score."""
    density = 200 * evidence["total"] / (evidence["tokens"] + 200)
    return [
        F.log1p(evidence["total"]),
        F.log1p(evidence["strongest"]),
        F.log1p(density),
    ]
