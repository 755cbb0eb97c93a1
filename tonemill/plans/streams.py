"""Streaming jobs run as backfills. Each processes a stored table in micro-batches and returns its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonemill.cluster import new_scratch_path
from tonemill.plans import inputs, stored_models
from tonemill.sources.inputs import get_table_path
from tonemill.sources.outputs import Table
from tonemill.streaming import ingestion, metrics, scoring, vocabulary
from tonemill.streaming.sources import read_backfill_stream


def _run_backfill(
    spark: SparkSession,
    folder: str,
    source: str,
    job: Callable[..., StreamingQuery],
    result: str,
) -> DataFrame:
    output_path = new_scratch_path(spark, result)
    job(
        read_backfill_stream(spark, get_table_path(folder, source), source),
        output=output_path,
    ).awaitTermination()
    return Table(spark, f"{output_path}/{result}").read()


def stream_ingest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw post stream and return the labelled, cleaned posts."""
    return _run_backfill(
        spark, folder, "post_lines", ingestion.ingest_posts, "cleaned_posts"
    )


def stream_vector_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw vector stream and return the latest valid vector for each word."""
    return _run_backfill(
        spark, folder, "vector_lines", ingestion.upsert_vectors, "word_vectors"
    )


def stream_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpus vocabulary incrementally, with each stem's counts and first line number."""
    return _run_backfill(
        spark, folder, "posts", vocabulary.maintain_vocabulary, "vocabulary"
    )


def stream_score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stream of test posts with both stored models."""
    scorers = stored_models.load_scorers(
        spark, folder, inputs.read_cleaned_posts(spark, folder)
    )
    return _run_backfill(
        spark,
        folder,
        "test_posts",
        partial(scoring.score_posts, scorers=scorers),
        "scores",
    )


def stream_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored MLP's sentiment scores by hour of posting time."""
    job = partial(
        scoring.hourly_sentiment, scorer=stored_models.perceptron_scorer(spark, folder)
    )
    return _run_backfill(spark, folder, "posts", job, "hourly_sentiment")


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute loss, accuracy, precision, recall and F1 per run, epoch and split from the score log stream."""
    return _run_backfill(spark, folder, "score_log", metrics.follow_metrics, "metrics")
