"""Live metrics for training runs, computed from their score logs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tonemill.cluster import ship_package
from tonemill.functions.metrics import is_valid_score
from tonemill.operators.evaluation import evaluate
from tonemill.sources.outputs import Table
from tonemill.streaming.runner import start

_GROUP_KEYS = ("run_id", "epoch", "split")


def follow_metrics(
    score_log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the table ``metrics``, with one row per run, epoch and split.

    Duplicate scores can arrive arbitrarily late, so every ``score_id`` stays in the streaming state.
    """
    ship_package(score_log.sparkSession)
    metrics_table = Table(score_log.sparkSession, f"{output}/metrics")
    valid = score_log.filter(is_valid_score()).select(
        "score_id", *_GROUP_KEYS, "label", "probability"
    )
    scores = valid.mapInArrow(_deduplicate_locally, valid.schema).dropDuplicates(
        ["score_id"]
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        metrics_table.upsert(batch_df, batch_no, _GROUP_KEYS)

    return start(evaluate(scores, _GROUP_KEYS), output, write_batch, interval)


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``score_id``, so that a hot key does not skew the shuffle.

    Streaming deduplication has no map-side step of its own.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["score_id"].to_numpy(), return_index=True)[1])
