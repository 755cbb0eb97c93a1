"""Building blocks for long chains of string rewrites."""

import string
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

Rewrite = Callable[[Column], Column]


def expand_char_ranges(pattern: str) -> str:
    """Expand ``a-z``, ``A-Z`` and ``0-9`` into explicit character lists, which Java matches over twice as fast."""
    ranges = {
        "a-z": string.ascii_lowercase,
        "A-Z": string.ascii_uppercase,
        "0-9": string.digits,
    }
    for char_range, chars in ranges.items():
        pattern = pattern.replace(char_range, chars)
    return pattern


def let(value: Column | str, body: Rewrite) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it.

    Without this, every step that references its input twice would double the cost of all preceding steps.
    """
    return F.transform(F.array(value), body)[0]


def replace_all(text: Column | str, passes: Iterable[tuple[str, str]]) -> Column:
    """Apply (pattern, replacement) regex passes in order, each to the output of the previous one."""
    for pattern, replacement in passes:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def rewrite_if_contains(
    text: Column | str, substrings: Sequence[str], rewrite: Rewrite
) -> Column:
    """Apply ``rewrite`` only if the text contains any of ``substrings``. This check is far cheaper than a regex."""
    return let(
        text,
        lambda value: F.when(
            reduce(or_, map(value.contains, substrings)), rewrite(value)
        ).otherwise(value),
    )


def rewrite_if_matches(text: Column | str, pattern: str, rewrite: Rewrite) -> Column:
    """Apply ``rewrite`` only if the text contains a match for ``pattern``, which should be a simple regex."""
    return let(
        text,
        lambda value: F.when(value.rlike(pattern), rewrite(value)).otherwise(value),
    )


def rewrite_matches(text: Column, pattern: str, rewrite: Rewrite) -> Column:
    """Replace each match of ``pattern`` with ``rewrite(match)``. Evaluates ``text`` twice."""
    segments = F.split(text, pattern, -1)
    replacements = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), rewrite)
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda segment, repl: F.concat_ws("", segment, repl)
        ),
        "",
    )
