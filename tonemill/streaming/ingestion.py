"""Streaming ingestion of raw lines. Rejected lines are written to tables under ``quarantine``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tonemill.functions.normalization import token_count
from tonemill.operators.ranking import last_per_key
from tonemill.operators.splits import label_posts
from tonemill.operators.text import with_cleaned_text
from tonemill.operators.vectors import DIMENSION
from tonemill.sources.outputs import Table
from tonemill.sources.posts import parse_post_lines
from tonemill.sources.vectors import parse_vector_lines
from tonemill.streaming.runner import start


def ingest_posts(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Parse, label and clean a stream of post records, and append them to the table ``cleaned_posts``."""
    posts_table = Table(lines.sparkSession, f"{output}/cleaned_posts")
    quarantine_table = Table(lines.sparkSession, f"{output}/quarantine/posts")
    parsed = parse_post_lines(lines)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        with parsed.cached(batch_df) as batch:
            cleaned = with_cleaned_text(label_posts(batch.accepted)).select(
                "line_no", "file_name", "label", "cleaned"
            )
            posts_table.append(
                cleaned.withColumn("token_count", token_count("cleaned")), batch_no
            )
            quarantine_table.append(batch.refused.hint("rebalance"), batch_no)

    return start(parsed.rows, output, write_batch, interval)


def upsert_vectors(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    dimension: int = DIMENSION,
) -> StreamingQuery:
    """Upsert each word's valid line with the highest ``line_no`` into ``word_vectors``, regardless of arrival order."""
    vectors_table = Table(lines.sparkSession, f"{output}/word_vectors")
    quarantine_table = Table(lines.sparkSession, f"{output}/quarantine/vectors")
    parsed = parse_vector_lines(lines, dimension)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        with parsed.cached(batch_df) as batch:
            vectors_table.upsert(
                last_per_key(batch.accepted, ["word"], "line_no"),
                batch_no,
                ["word"],
                "line_no",
            )
            quarantine_table.append(batch.refused.hint("rebalance"), batch_no)

    return start(parsed.rows, output, write_batch, interval)
