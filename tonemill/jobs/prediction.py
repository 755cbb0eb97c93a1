"""Batch inference and evaluation of a saved model on post files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.labels import binary_label, is_usable
from tonemill.functions.metrics import (
    METRICS,
    metrics_from_aggregates,
    prediction,
    metric_aggregates,
)
from tonemill.jobs.ingestion import accepted_vectors, ingest_posts
from tonemill.models.activations import Activation
from tonemill.models.classifier import Classifier
from tonemill.models.scoring import Scorer
from tonemill.operators.features import build_vector_lookup
from tonemill.operators.text import with_cleaned_text
from tonemill.operators.vectors import get_latest_vectors
from tonemill.sources.outputs import Table
from tonemill.sources.posts import PostFiles
from tonemill.sources.vectors import VectorFiles


def load_scorer(
    spark: SparkSession,
    model: str,
    vectors: VectorFiles | None,
    output: str,
    activation: Activation | None = None,
) -> Scorer:
    """Load a scorer for a saved model. ``vectors`` is required for a perceptron saved without its word vectors."""
    classifier = Classifier.load(spark, model, activation)
    if classifier.embedding is not None or vectors is None:
        return Scorer(classifier)
    vectors_df = get_latest_vectors(accepted_vectors(spark, vectors, output))
    return Scorer(classifier, build_vector_lookup(vectors_df, classifier.stem))


def predict_posts(
    spark: SparkSession,
    posts: PostFiles,
    model: str,
    output: str,
    vectors: VectorFiles | None = None,
    activation: Activation | None = None,
) -> DataFrame:
    """Write each post's probability and predicted label to the ``predictions`` table and return it."""
    scorer = load_scorer(spark, model, vectors, output, activation)
    scores_df = scorer.score(
        with_cleaned_text(ingest_posts(spark, posts, output)),
        ["line_no", "file_name", "post_id"],
    )
    return Table(spark, f"{output}/predictions").replace(
        scores_df.withColumn("prediction", prediction())
    )


def evaluate_model(
    spark: SparkSession,
    posts: PostFiles,
    model: str,
    output: str,
    vectors: VectorFiles | None = None,
    activation: Activation | None = None,
) -> DataFrame:
    """Evaluate a saved model on labelled files. Writes ``predictions`` and per-file ``metrics``; returns the metrics.

    Each record is either rejected as malformed, skipped because it has no binary label or no text, or scored.
    """
    scorer = load_scorer(spark, model, vectors, output, activation)
    posts_df = ingest_posts(spark, posts, output).withColumn("label", binary_label())
    scores_df = scorer.score(
        with_cleaned_text(posts_df.filter(is_usable())),
        ["line_no", "file_name", "label"],
    )
    scores_df = Table(spark, f"{output}/predictions").replace(
        scores_df.withColumn("prediction", prediction())
    )

    rejected_df = (
        Table(spark, f"{output}/quarantine/posts")
        .read()
        .select("file_name", F.lit(True).alias("rejected"))
    )
    unscored_df = rejected_df.union(
        posts_df.filter(~is_usable()).select("file_name", F.lit(False))
    )
    aggregates = [
        F.count_if("rejected").alias("n_rejected"),
        F.count_if(~F.col("rejected")).alias("n_skipped"),
        *metric_aggregates(),
    ]
    file_stats_df = (
        scores_df.unionByName(unscored_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*aggregates)
    )
    n, *metrics = metrics_from_aggregates()
    nullable_metrics = (
        F.when(n > 0, metric).alias(name) for name, metric in zip(METRICS, metrics)
    )
    metrics_df = file_stats_df.select(
        "file_name",
        "n_rejected",
        "n_skipped",
        n,
        "tp",
        "fp",
        "fn",
        "tn",
        *nullable_metrics,
    )
    return Table(spark, f"{output}/metrics").replace(metrics_df)
