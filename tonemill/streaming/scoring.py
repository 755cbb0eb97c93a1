"""Streaming scoring of posts, using models and vectors that are fixed before the stream starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.metrics import prediction, sentiment_summary
from tonemill.functions.times import parse_posting_time, utc_hour
from tonemill.models.scoring import MultiScorer, Scorer
from tonemill.operators.text import with_cleaned_text
from tonemill.sources.outputs import Table
from tonemill.streaming.runner import start


def score_posts(
    posts: DataFrame,
    scorers: dict[str, Scorer],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each post's probability and prediction to the table ``scores``, in columns prefixed by scorer name."""
    scores_table = Table(posts.sparkSession, f"{output}/scores")
    multi_scorer, columns = MultiScorer(scorers), [F.col("line_no")]
    for name in scorers:
        columns += [
            F.col(name).alias(f"{name}_probability"),
            prediction(name).alias(f"{name}_prediction"),
        ]

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        scores_table.append(
            multi_scorer.score(batch_df, ["line_no"]).select(columns), batch_no
        )

    return start(
        with_cleaned_text(posts).select("line_no", "cleaned"),
        output,
        write_batch,
        interval,
    )


def hourly_sentiment(
    posts: DataFrame, scorer: Scorer, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the table ``hourly_sentiment``, grouped by the UTC hour in which each post was written.

    Posts can arrive weeks late and must still be counted, so there is no watermark. The table has one row per hour and
    serves as the state: each micro-batch is aggregated by hour and merged into it.
    """
    hourly_table = Table(posts.sparkSession, f"{output}/hourly_sentiment")

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        last_batch_no = hourly_table.last_number()
        if batch_no <= last_batch_no:
            return
        scored = scorer.score(batch_df, ["hour_start"]).filter(
            F.col("hour_start").isNotNull()
        )
        stats = scored.groupBy("hour_start").agg(*sentiment_summary())
        hourly_table.upsert(
            (
                stats
                if last_batch_no < 0
                else _merge_hourly_stats(hourly_table.read(), stats)
            ),
            batch_no,
            ["hour_start"],
        )

    cleaned = with_cleaned_text(posts.filter(F.col("tweet").isNotNull()))
    return start(
        cleaned.select(utc_hour(parse_posting_time()).alias("hour_start"), "cleaned"),
        output,
        write_batch,
        interval,
    )


def _merge_hourly_stats(stored_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Merge stored and new aggregates, returning only the hours present in ``new_stats``."""
    all_stats = stored_stats.withColumn("is_new", F.lit(False)).unionByName(
        new_stats.withColumn("is_new", F.lit(True))
    )
    merged = all_stats.groupBy("hour_start").agg(
        F.sum("n_scored").alias("n_scored"),
        F.sum("n_positive").alias("n_positive"),
        (
            F.sum(F.col("mean_probability") * F.col("n_scored")) / F.sum("n_scored")
        ).alias("mean_probability"),
        F.bool_or("is_new").alias("is_new"),
    )
    return merged.filter("is_new").drop("is_new")
