"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table folder, which holds the labelled
documents used to train the two classifiers. All but the last return rows of ``docs`` unchanged and preserve every
column, regardless of its name. Null text is treated as empty, texts are never truncated, null ids and duplicate rows
get no special handling, and empty input gives empty output. Identical texts get identical scores from each classifier,
so they are kept or dropped together. Thresholds are inclusive: a score equal to one counts as good or toxic,
respectively.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.llm import queries
from tonemill.llm.jaccard_join import JaccardJoin
from tonemill.llm.tasks import unique_column_name
from tonemill.sources.inputs import repartition_small_scan


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a quality score below 0.5."""
    score_col = unique_column_name(docs, "score")
    scored = queries.fit_quality_classifier(spark, folder).score(
        repartition_small_scan(docs, "doc_id"), score_col
    )
    return scored.filter(F.col(score_col) >= queries.QUALITY_THRESHOLD).drop(score_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or more."""
    score_col = unique_column_name(docs, "score")
    scored = queries.fit_toxicity_classifier(spark, folder).score(
        repartition_small_scan(docs, "doc_id"), score_col
    )
    return scored.filter(F.col(score_col) < queries.TOXICITY_THRESHOLD).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity 0.8 on five-word shingles, keeping the smallest id per connected component."""
    return JaccardJoin(width=5, threshold=0.8).keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample each document zero, one or two times to match the source weights. Copies keep their id."""
    return queries.build_training_mixture(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of every row into training sequences and return one row per chunk.

    No sequence contains the same chunk twice, even though mixing duplicates documents. Chunks of equal length are
    placed in ``doc_id`` order.
    """
    return queries.build_training_sequences(
        repartition_small_scan(docs, "doc_id"), copies_apart=True
    )
