"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Each document is split into overlapping tiles, once per octave of periods, with longer tiles for longer periods. Tiles
are processed independently to produce run fragments, which are shuffled by document and period and merged into runs.
The worst-case cost is O(n log n) for n words, and words are compared exactly, never hashed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.cluster import get_shuffle_partitions
from tonemill.llm import counting, tasks
from tonemill.llm.period_tiles import Octave, Tiles
from tonemill.llm.words import Words

_DOCUMENT_KEY = ["doc_id", "digest"]
_TILES_SCHEMA = (
    "doc_id bigint, digest bigint, octave int, origin bigint, margin int, codes binary"
)
_FRAGMENTS_SCHEMA = (
    "doc_id bigint, digest bigint, period bigint, start bigint, end bigint"
)
# Matches a word with its leading whitespace, or the trailing whitespace of the text.
_PADDED_WORD_PATTERN = re.compile(r"[ \t-\r]*+[^ \t-\r]*+")


@dataclass(frozen=True)
class RunFinder:
    """Find maximal periodic runs of words.

    A run is a word sequence with a smallest period ``q``, so words ``q`` positions apart are identical. It has at least
    ``2 * q`` words and cannot be extended in either direction. Words are split on ASCII whitespace and indexed from 0.

    Attributes:
        min_length: minimum run length, in words.
        tile_words: approximate minimum tile size, in words. Does not affect the result.
        spread_bytes: text size above which tiles are repartitioned across the cluster. Tiles of smaller texts are
            processed without a shuffle. Does not affect the result.
    """

    min_length: int = 12
    tile_words: int = 1024
    spread_bytes: int = tasks.BATCH_BYTES

    def __post_init__(self):
        if self.min_length < 2 or self.tile_words < 1:
            raise ValueError("A run needs at least two words, and a tile at least one.")

    def runs(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``start``, ``length`` and ``period`` of every run in the ``text`` column.

        Runs with different periods may overlap or be nested. Null and empty texts have no runs, and long texts are
        never truncated. Rows with the same id and text count as one document, and a null id is treated like any other.
        Empty input gives empty output, and other columns are ignored.
        """
        return self._runs(docs).drop("digest")

    def collapse(
        self, docs: DataFrame, runs: str = "runs", collapsed: str = "collapsed"
    ) -> DataFrame:
        """Add each row's ``runs``, sorted by start then period, and its text with repeats removed as ``collapsed``.

        A word and its leading whitespace are removed if the word falls after the first period of any run containing it.
        The rest of the text is unchanged, and a null text stays null. All rows, including duplicates, and all columns
        are preserved, except that existing columns with the two output names are overwritten.
        """
        key_col = tasks.unique_column_name(docs, "document")
        runs_col = tasks.unique_column_name(docs, "found")
        sorted_runs = F.sort_array(
            F.collect_list(F.struct("start", "length", "period"))
        )
        doc_runs = (
            self._runs(docs)
            .groupBy(F.struct(*_DOCUMENT_KEY).alias(key_col))
            .agg(sorted_runs.alias(runs_col))
        )
        join_key = F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"), _text_digest()
        )
        joined = docs.withColumn(key_col, join_key).join(doc_runs, key_col, "left")
        collapsed_text = F.arrow_udf(_collapse_texts, "string")(
            F.when(F.col(runs_col).isNotNull(), F.col("text")), runs_col
        )
        new_columns = {
            runs: F.coalesce(runs_col, F.array()),
            collapsed: F.coalesce(collapsed_text, "text"),
        }
        return joined.withColumns(new_columns).drop(key_col, runs_col)

    def _runs(self, docs: DataFrame) -> DataFrame:
        texts = tasks.select_id_and_text(docs, _text_digest())
        is_long = F.octet_length("text") > self.spread_bytes
        local_tiles, shuffled_tiles = (
            tasks.map_batches(texts.filter(cond), self._cut, _TILES_SCHEMA)
            for cond in (~is_long, is_long)
        )
        shuffled_tiles = shuffled_tiles.repartition(
            get_shuffle_partitions(docs.sparkSession),
            *_DOCUMENT_KEY,
            "octave",
            "origin",
        )
        fragments = tasks.map_batches(
            local_tiles.union(shuffled_tiles), self._solve, _FRAGMENTS_SCHEMA
        )
        return _merge_fragments(fragments).filter(
            F.col("length") >= F.greatest(F.lit(self.min_length), 2 * F.col("period"))
        )

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.rebatch_by_bytes(batches):
            words = Words.of(batch["text"])
            for octave in range(int(words.counts.max() // 2).bit_length()):
                doc_indices, tiles = Octave.of(
                    octave, self.min_length, self.tile_words
                ).cut(words.codes, words.counts)
                codes = counting.pack_arrays(
                    tiles.codes.astype(np.int32, copy=False), tiles.edges
                )
                doc_keys = batch.select(_DOCUMENT_KEY).take(doc_indices).columns
                yield *doc_keys, np.full(
                    len(doc_indices), octave
                ), tiles.origins, tiles.margins, codes

    def _solve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            octaves = to_numpy(batch["octave"])
            for octave in tasks.distinct(octaves).tolist():
                rows = batch.filter(octaves == octave)
                data, offsets = tasks.get_binary_buffers(
                    rows["codes"].cast(pa.large_binary())
                )
                tiles = Tiles(
                    data.view(np.int32),
                    offsets // 4,
                    to_numpy(rows["origin"]),
                    to_numpy(rows["margin"]),
                )
                fragments = list(
                    Octave.of(octave, self.min_length, self.tile_words).fragments(tiles)
                )
                tile_indices, *spans = np.array(fragments, np.int64).reshape(-1, 4).T
                yield *rows.select(_DOCUMENT_KEY).take(tile_indices).columns, *spans


def longest_run(runs: Column | str) -> Column:
    """Return the longest run in an array, breaking ties by earliest start and then smallest period."""
    ranked = F.transform(
        runs, lambda run: F.struct((-run["length"]).alias("rank"), run.alias("run"))
    )
    return F.array_min(ranked)["run"]


def _text_digest() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64("text").alias("digest")


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent fragments per document and period. Duplicates are first dropped map-side."""
    group_keys = [*_DOCUMENT_KEY, "period"]
    window = Window.partitionBy(group_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = fragments.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("run_no", F.count_if("opens").over(window))
    length = F.max("end") - F.min("start") + F.col("period")
    spans = numbered.groupBy(*group_keys, "run_no").agg(
        F.min("start").alias("first"), length.alias("length")
    )
    return spans.select(
        *_DOCUMENT_KEY, F.col("first").alias("start"), "length", "period"
    )


def _collapse_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), runs.to_pylist())
    return pa.array(
        [text and _remove_repeats(text, text_runs) for text, text_runs in pairs],
        pa.string(),
    )


def _remove_repeats(text: str, runs: list[dict]) -> str:
    padded_words = _PADDED_WORD_PATTERN.findall(text)
    coverage_deltas = np.zeros(len(padded_words) + 1, np.int64)
    for run in runs:
        coverage_deltas[run["start"] + run["period"]] += 1
        coverage_deltas[run["start"] + run["length"]] -= 1
    return "".join(compress(padded_words, (np.cumsum(coverage_deltas) == 0).tolist()))
