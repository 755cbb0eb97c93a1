"""Jobs that train word vectors on a corpus and publish them in the same format as pretrained vectors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.jobs.ingestion import ingest_posts
from tonemill.operators.text import with_cleaned_text
from tonemill.sources.outputs import Table
from tonemill.sources.posts import PostFiles
from tonemill.sources.vectors import write_vector_lines
from tonemill.training.word_vectors import VectorSettings, train_word_vectors

_log = logging.getLogger(__name__)


def publish_vectors(
    spark: SparkSession,
    posts: DataFrame,
    output: str,
    settings: VectorSettings = VectorSettings(),
) -> DataFrame:
    """Train a vector for every stem in the ``tweet`` column, then write and return the ``word_vectors`` table.

    The vectors are also exported as text in descending word frequency, which any job accepts in place of pretrained
    vectors. Exports are versioned: the first run writes ``releases/0``, the next ``releases/1``, and so on.
    """
    table = Table(spark, f"{output}/word_vectors")
    vectors_df = table.replace(train_word_vectors(with_cleaned_text(posts), settings))
    release_path = f"{output}/releases/{table.last_number()}"
    write_vector_lines(vectors_df.orderBy(F.desc("occurrences"), "word"), release_path)
    _log.info("The vectors are in %s", release_path)
    return vectors_df


def learn_from_delivery(
    spark: SparkSession,
    posts: PostFiles,
    output: str,
    settings: VectorSettings = VectorSettings(),
) -> DataFrame:
    """Ingest posts, then train and publish word vectors on those that are not held out, regardless of label."""
    return publish_vectors(
        spark,
        ingest_posts(spark, posts, output).filter(~F.col("held_out")),
        output,
        settings,
    )
