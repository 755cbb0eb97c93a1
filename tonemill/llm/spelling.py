"""Spelling variant grouping: a rare word is treated as a variant of a much more frequent word at edit distance 1.

Neighbours are found by scanning sorted lists (:mod:`tonemill.llm.edit_scan`). A vocabulary can be far too large for one
task, so it is partitioned without losing any pair. Let ``size`` be the length of the shorter of two neighbours. Their
first mismatch falls in one half of that length, the *window*, and they match outside it. Words of length ``size`` or
``size + 1`` with the same prefix and suffix around a window therefore form a posting list, and only their windows need
to be scanned. Oversized posting lists are split by halving the window again.
"""

import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.cluster import materialize, get_shuffle_partitions
from tonemill.llm import tasks
from tonemill.llm.edit_scan import SortedWordLists
from tonemill.operators.joins import skew_aware_join

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_POSTING_LIST_KEY = ["size", "before", "after"]
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, best_n bigint, best string"
_BUCKET_WORDS = 200_000


def extract_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the full ``text``, with A-Z lowercased.

    Null or empty texts produce no rows. Duplicate rows and rows with a null id are included, and other columns are
    ignored.
    """
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    # lower() is equivalent to translate() on ASCII input, and much faster.
    is_ascii = F.octet_length("word") == F.length("word")
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return matches.withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(lowercased)
    )


@dataclass(frozen=True)
class SpellingGrouper:
    """Groups spelling variants by edit distance and relative frequency.

    Attributes:
        min_length: minimum word length in code points. Shorter words are often one edit apart by chance.
        min_count: minimum number of occurrences of a word.
        ratio: minimum ratio of a form's frequency to that of its variant.
        list_words: maximum number of words per posting list. Does not affect the result.
    """

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10
    list_words: int = 50_000

    def __post_init__(self):
        if min(self.min_length, self.min_count, self.list_words) < 1 or self.ratio <= 1:
            raise ValueError(
                "The length, count and list size must be positive, and the ratio above 1."
            )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word`` in ``occurrences``.

        ``n`` is the word's frequency and ``n_near`` its number of neighbours: words that differ by one inserted,
        deleted or substituted code point. ``form`` is the most frequent neighbour, with ties broken by code-point
        order, and ``form_n`` is its frequency. Both are null unless that neighbour meets ``ratio``. ``root`` is the
        last word in the chain of forms.

        Null words are dropped, long words are never truncated, empty input gives empty output, and other columns are
        ignored.
        """
        counts = (
            occurrences.filter(F.length("word") >= self.min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
        )
        words = materialize(counts.filter(F.col("n") >= self.min_count))
        top_neighbour = F.min(
            F.struct((-F.col("best_n")).alias("rank"), "best", "best_n")
        ).alias("top")
        neighbours = (
            self._neighbours(words)
            .groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), top_neighbour)
        )
        is_variant = F.col("top.best_n") >= self.ratio * F.col("n")
        forms = words.join(neighbours, "word", "left").select(
            "word",
            F.when(is_variant, F.col("top.best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, F.col("top.best_n")).alias("form_n"),
        )
        return _resolve_roots(materialize(forms)).select(
            "word", "form", "root", "n", "n_near", "form_n"
        )

    def _neighbours(self, words: DataFrame) -> DataFrame:
        """Return the neighbour count and most frequent neighbour per word and posting list, where there are any."""
        with_size = words.withColumn(
            "size", F.explode(F.array(F.length("word"), F.length("word") - 1))
        )
        full_windows = with_size.withColumns(
            {"before": F.lit(""), "after": F.lit(""), "window": F.col("word")}
        )
        entries = _split_windows(full_windows.filter(F.col("size") >= self.min_length))
        finalized = []
        total_entries = 0
        while True:
            list_counts = entries.groupBy(_POSTING_LIST_KEY).agg(
                F.count("*").alias("words")
            )
            is_oversized = (F.col("words") > self.list_words) & (_window_width() > 1)
            # Lists that need no further splitting are aggregated into one row with a null key.
            sizes = list_counts.groupBy(
                F.when(is_oversized, F.struct(*_POSTING_LIST_KEY)).alias("list")
            ).agg(F.sum("words").alias("words"))
            sizes = materialize(sizes.select("list.*", "words"))
            n_oversized, n_finalized = sizes.agg(
                F.count("size"), F.sum(F.when(F.isnull("size"), F.col("words")))
            ).first()
            total_entries += n_finalized or 0
            if not n_oversized:
                break
            flagged = materialize(
                skew_aware_join(entries, sizes, _POSTING_LIST_KEY, ["window"])
            )
            finalized.append(flagged.filter(F.isnull("words")).select(entries.columns))
            entries = _split_windows(flagged.filter(F.isnotnull("words")))
        n_buckets = tasks.group_count(
            total_entries, _BUCKET_WORDS, get_shuffle_partitions(words.sparkSession)
        )
        bucketed = reduce(DataFrame.union, finalized, entries).withColumn(
            "bucket", tasks.hash_bucket(n_buckets, *_POSTING_LIST_KEY)
        )
        return tasks.map_groups(
            tasks.dealt(bucketed, "bucket", n_buckets),
            "bucket",
            _scan_posting_lists,
            _NEIGHBOURS_SCHEMA,
        )


def _window_width() -> Column:
    """Return the window length for the shorter words of a posting list."""
    return F.col("size") - F.length("before") - F.length("after")


def _split_windows(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per half of its window. Windows of width 1 are left unchanged."""
    left_width = F.floor(_window_width() / 2).cast("int")
    right_width = _window_width() - left_width
    length = F.length("window")

    def build_entry(before: Column, after: Column, window: Column) -> Column:
        return F.struct(
            before.alias("before"), after.alias("after"), window.alias("window")
        )

    left_half = build_entry(
        F.col("before"),
        F.concat(F.right("window", right_width), "after"),
        F.left("window", length - right_width),
    )
    right_half = build_entry(
        F.concat("before", F.left("window", left_width)),
        F.col("after"),
        F.right("window", length - left_width),
    )
    return entries.select(
        "size",
        F.inline(
            F.when(left_width > 0, F.array(left_half, right_half)).otherwise(
                F.array(right_half)
            )
        ),
        "n",
    )


def _scan_posting_lists(bucket: pa.Table) -> tasks.Columns:
    rows = bucket.sort_by(
        [(name, "ascending") for name in [*_POSTING_LIST_KEY, "window"]]
    )
    key_changes = [
        to_numpy(pc.not_equal(rows[name][1:], rows[name][:-1]))
        for name in _POSTING_LIST_KEY
    ]
    posting_lists = SortedWordLists(
        rows["window"].to_pylist(), np.append(True, np.any(key_changes, axis=0))
    )
    words = pc.binary_join_element_wise(
        rows["before"], rows["window"], rows["after"], ""
    )
    is_shorter = to_numpy(pc.equal(pc.utf8_length(words), rows["size"]))
    is_last_window = to_numpy(pc.equal(rows["after"], ""))
    rank_order = pc.sort_indices(
        pa.table({"n": rows["n"], "word": words}),
        [("n", "descending"), ("word", "ascending")],
    )
    ranks = np.argsort(to_numpy(rank_order))

    counts = np.zeros(len(rows), np.int64)
    best_ranks = np.full(len(rows), len(rows))
    for first, second, is_append in posting_lists.near_pairs():
        # Avoid double counting: a pair of longer words belongs to the next size, and a pair whose first mismatch is
        # after the window belongs to a later window.
        in_scope = (is_shorter[first] | is_shorter[second]) & (
            is_last_window[first] | ~is_append
        )
        for word_idx, neighbour_idx in (
            (first[in_scope], second[in_scope]),
            (second[in_scope], first[in_scope]),
        ):
            np.add.at(counts, word_idx, 1)
            np.minimum.at(best_ranks, word_idx, ranks[neighbour_idx])
    matched_idx = np.flatnonzero(counts)
    best_idx = rank_order.take(best_ranks[matched_idx])
    return (
        words.take(matched_idx),
        counts[matched_idx],
        rows["n"].take(best_idx),
        words.take(best_idx),
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Add each word's ``root`` by pointer jumping. Chains are short because counts grow geometrically along them."""
    links = forms.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = materialize(links.join(links.toDF("root", "further"), "root", "left"))
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter(F.isnotnull("further")).isEmpty():
            return forms.join(links, "word", "left").withColumn(
                "root", F.coalesce("root", "word")
            )
