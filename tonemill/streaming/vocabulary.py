"""Maintain the stem vocabulary of a stream of posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.text import with_cleaned_text
from tonemill.operators.vocabulary import count_stems
from tonemill.sources.outputs import Table
from tonemill.streaming.runner import start


def maintain_vocabulary(
    posts: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the table ``vocabulary`` with each stem's counts and the lowest ``line_no`` it occurs in.

    The counts are kept in streaming state, and each micro-batch upserts only the stems that changed.
    """
    vocabulary_table = Table(posts.sparkSession, f"{output}/vocabulary")
    counts = count_stems(
        with_cleaned_text(posts.filter(F.col("tweet").isNotNull())),
        F.min("line_no").alias("first_line_no"),
    )
    return start(
        counts,
        output,
        lambda batch_df, batch_no: vocabulary_table.upsert(
            batch_df, batch_no, ["stem"]
        ),
        interval,
    )
