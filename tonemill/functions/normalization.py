"""Text normalization to lowercase ASCII words and tags, and tokenization."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.rewriting import rewrite_if_contains, expand_char_ranges
from tonemill.functions.tagging import tag_text

# English contractions and their expansions, in replacement order: irregular forms first, then suffixes.
IRREGULAR_CONTRACTIONS = {
    "won't": "will not",
    "can't": "can not",
    "i'm": "i am",
    "ain't": "is not",
}
CONTRACTION_SUFFIXES = {
    "'ll": "will",
    "n't": "not",
    "'ve": "have",
    "'s": "is",
    "'re": "are",
    "'d": "would",
}


def fold_text(text: Column | str) -> Column:
    """Lowercase the text and replace line breaks, tabs and backspaces with spaces."""
    return F.regexp_replace(F.lower(text), r"[\n\t\x08\r]", " ")


def _expand_if_contracted(lowered: Column) -> Column:
    return rewrite_if_contains(lowered, ["'"], _expand_all_contractions)


def _expand_all_contractions(lowered: Column) -> Column:
    for contraction, expansion in IRREGULAR_CONTRACTIONS.items():
        lowered = F.replace(lowered, F.lit(contraction), F.lit(expansion))
    return reduce(_expand_contraction_suffix, CONTRACTION_SUFFIXES, lowered)


def _expand_contraction_suffix(lowered: Column, ending: str) -> Column:
    # The suffix must follow a word character. Use a capture group, as a lookbehind would miss characters above U+FFFF.
    pattern = rf"([\p{{L}}\p{{N}}_]){ending}"
    replacement = f"$1 {CONTRACTION_SUFFIXES[ending]}"
    return rewrite_if_contains(
        lowered, [ending], lambda value: F.regexp_replace(value, pattern, replacement)
    )


def expand_contractions(text: Column | str) -> Column:
    """Apply :func:`fold_text` and expand contractions. Possessives are expanded too: ``jo's`` becomes ``jo is``."""
    return _expand_if_contracted(fold_text(text))


def keep_letters(text: Column | str) -> Column:
    """Keep runs of ASCII letters and angle brackets, separated by single spaces."""
    return F.trim(F.regexp_replace(text, expand_char_ranges("[^A-Za-z<>]+"), " "))


def normalize_text(text: Column | str) -> Column:
    """Normalize text to lowercase words and tags with contractions expanded. Drops digits and non-ASCII characters."""
    return keep_letters(_expand_if_contracted(F.lower(text)))


def clean_text(text: Column | str) -> Column:
    """Apply the full cleaning pipeline: tagging, then normalization."""
    return normalize_text(tag_text(text))


def tokens(cleaned: Column | str) -> Column:
    """Split cleaned text into tokens. An empty string yields a single empty token."""
    return F.split(cleaned, " ")


def token_count(cleaned: Column | str) -> Column:
    """Count the tokens in cleaned text. The result is at least 1, or null for null input."""
    return F.array_size(tokens(cleaned))
