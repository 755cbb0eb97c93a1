"""Document quality classifier based on a sparse rule ensemble over text statistics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.llm.labelled import sample_labelled_docs
from tonemill.llm.rule_ensemble import RuleEnsemble
from tonemill.llm.tasks import prepare_workers
from tonemill.llm.text_statistics import STATISTICS, text_statistics


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. Print ``rules`` to inspect the learned rules and their weights."""

    rules: RuleEnsemble

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "QualityClassifier":
        """Fit to ``labels.quality`` (1 is high quality) on a sample of at most ``max_examples`` documents.

        Text statistics are collected to the driver, but the texts are not. With no examples, every score is 0.5.
        """
        prepare_workers(docs.sparkSession)
        sample = sample_labelled_docs(docs, labels, "quality", max_examples)
        features = sample.select(
            "doc_id", "label", text_statistics("text").alias("statistics")
        )
        examples = (
            features.select("doc_id", "label", "statistics.*")
            .toArrow()
            .sort_by("doc_id")
        )
        statistics = {name: to_numpy(examples[name]) for name in STATISTICS}
        return cls(RuleEnsemble.fit(statistics, to_numpy(examples["label"])))

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace column ``name`` with the probability that ``text`` is high quality, without a shuffle.

        The score depends only on the full text, so identical texts get identical scores. A null text is scored as an
        empty string. All rows are preserved, including duplicates, and empty input gives empty output.
        """
        prepare_workers(docs.sparkSession)
        return docs.withColumn(name, text_statistics("text")).withColumn(
            name, self.rules.probability(F.col(name))
        )
