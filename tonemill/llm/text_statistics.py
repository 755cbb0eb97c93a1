"""Language-independent, document-level text statistics for distinguishing prose from lists, spam and noise."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy
from tonemill.llm.tasks import slice_by_bytes
from tonemill.llm.words import Words

STATISTICS = [
    "words",
    "word_length",
    "short_words",
    "upper_case_words",
    "capitalized_words",
    "letterless_words",
    "words_with_digits",
    "words_with_symbols",
    "sentence_ends",
    "distinct_words",
    "vocabulary_growth",
    "commonest_word",
    "stutters",
    "distinct_pairs",
    "words_per_line",
    "distinct_lines",
]

_WORD_PATTERNS = {
    "upper_case_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalized_words": r"^\p{Lu}",
    "letterless_words": r"^\PL*$",
    "words_with_digits": r"\p{Nd}",
    "words_with_symbols": r"[^\pL\pM\pN.,;:'’\"()?-]",
    "sentence_ends": r"[.?]$",
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS``. Most are fractions of the word count, and all are 0 for null or blank text."""
    return F.arrow_udf(
        _compute_statistics_struct, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _compute_statistics_struct(texts: pa.Array) -> pa.Array:
    batch_stats = [
        _compute_batch_statistics(texts[row_slice])
        for row_slice in slice_by_bytes(texts)
    ]
    return pa.StructArray.from_arrays(
        [
            np.concatenate([np.zeros(0), *(stats[name] for stats in batch_stats)])
            for name in STATISTICS
        ],
        STATISTICS,
    )


def _compute_batch_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    lines = Words.of_lists(pc.split_pattern(texts.fill_null(""), "\n"))
    n_texts = len(texts)
    divisor = np.maximum(words.counts, 1)

    def mean_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, vocab_values[words.codes], n_texts) / divisor

    lengths = to_numpy(pc.utf8_length(words.vocabulary))
    distinct_counts, max_counts = _distinct_and_max_counts(
        words.owners, words.codes, n_texts
    )
    bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    text_indices = words.owners[bigram_starts]
    first = words.codes[bigram_starts].astype(np.int64)
    second = words.codes[bigram_starts + 1]
    bigram_codes = to_numpy(
        pa.array(first * len(lengths) + second).dictionary_encode().indices
    )
    pattern_fractions = {
        name: mean_per_text(
            to_numpy(pc.match_substring_regex(words.vocabulary, pattern))
        )
        for name, pattern in _WORD_PATTERNS.items()
    }
    has_words = words.counts > 0
    return pattern_fractions | {
        "words": words.counts,
        "word_length": mean_per_text(lengths),
        "short_words": mean_per_text(lengths <= 3),
        "distinct_words": distinct_counts / divisor,
        "vocabulary_growth": np.log1p(distinct_counts) / np.log1p(divisor),
        "commonest_word": max_counts / divisor,
        "stutters": np.bincount(text_indices, first == second, n_texts) / divisor,
        "distinct_pairs": (
            _distinct_and_max_counts(text_indices, bigram_codes, n_texts)[0] + has_words
        )
        / divisor,
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "distinct_lines": has_words
        * _distinct_and_max_counts(lines.owners, lines.codes, n_texts)[0]
        / np.maximum(lines.counts, 1),
    }


def _distinct_and_max_counts(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the number of distinct codes and the count of the most frequent code."""
    pairs, pair_counts = np.unique(text_indices << 32 | codes, return_counts=True)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, pairs >> 32, pair_counts)
    return np.bincount(pairs >> 32, minlength=n_texts), max_counts
