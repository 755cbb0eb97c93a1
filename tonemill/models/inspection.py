"""Inspect which phrases activate the filters of a convolutional classifier."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonemill.models.classifier import Classifier
from tonemill.operators.features import padded_entries
from tonemill.operators.lookup import TokenMatches, WordLookup
from tonemill.operators.ranking import top_rows_per_group

_SPECIAL_TOKENS = ["[UNK]", "[PAD]"]


def top_activating_phrases(
    cleaned_df: DataFrame, convnet: Classifier, count: int = 10
) -> DataFrame:
    """Return the ``count`` distinct phrases with the highest response for each filter, with their occurrence counts.

    A phrase in the global top k is also in the top k of every batch that contains it. Each batch therefore emits only
    its local top k, and summing the partial counts gives exact totals.

    Returns:
        ``filter_no`` (the filter's index in the network), ``rank_no``, ``width``, ``phrase``, ``response``,
        ``occurrences`` and ``output_weight``, which is positive if the filter favors label 1.
    """
    network = convnet.network
    embedding = convnet.embedding
    taps, biases, output_matrix, _ = network.tensors(convnet.weights.astype(np.float64))
    batch_fn = partial(
        _top_phrases_in_batch,
        network.widths,
        taps,
        biases,
        embedding.special,
        convnet.sequence_length,
        count,
    )
    schema = StructType.fromDDL(
        "filter_no int, phrase string, response double, occurrences bigint"
    )
    texts_df = cleaned_df.filter(F.col("cleaned").isNotNull()).select("cleaned")
    candidates_df = WordLookup(embedding.words, "vector", convnet.stem).flat_map(
        texts_df, batch_fn, schema
    )
    agg_exprs = [
        F.max("response").alias("response"),
        F.sum("occurrences").alias("occurrences"),
    ]
    phrases_df = candidates_df.groupBy("filter_no", "phrase").agg(*agg_exprs)
    return top_rows_per_group(
        phrases_df, ["filter_no"], [F.desc("response"), "phrase"], count, "rank_no"
    ).select(
        "filter_no",
        "rank_no",
        F.get(F.lit(list(network.widths)), "filter_no").alias("width"),
        "phrase",
        "response",
        "occurrences",
        F.get(F.lit(output_matrix[0].tolist()), "filter_no").alias("output_weight"),
    )


def _top_phrases_in_batch(
    widths: tuple[int, ...],
    taps: np.ndarray,
    biases: np.ndarray,
    special: np.ndarray,
    length: int,
    count: int,
    batch: pa.RecordBatch,
    matches: list[TokenMatches],
) -> list[pa.Array]:
    (token_matches,) = matches
    sequences = padded_entries(token_matches, length)
    words = np.array(token_matches.words + _SPECIAL_TOKENS, object)
    # Round so that a word's dot product does not depend on its position in the matrix.
    products = (
        taps @ np.vstack([token_matches.values.reshape(-1, taps.shape[1]), special]).T
    ).round(10)
    rows = []
    for filter_no, (width, tap_products) in enumerate(
        zip(widths, np.split(products, np.cumsum(widths)))
    ):
        windows = np.lib.stride_tricks.sliding_window_view(sequences, width, axis=1)
        responses = biases[filter_no] + sum(
            tap[windows[..., offset]] for offset, tap in enumerate(tap_products)
        )
        is_top_k = responses >= np.unique(responses, return_counts=True)[0][-count:][0]
        phrases, first_idx, occurrences = np.unique(
            windows[is_top_k], axis=0, return_index=True, return_counts=True
        )
        rows += zip(
            [filter_no] * len(first_idx),
            map(" ".join, words[phrases]),
            responses[is_top_k][first_idx],
            occurrences,
        )
    return list(map(pa.array, zip(*rows)))
