"""The Porter stemmer ("An algorithm for suffix stripping", 1980), implemented as a chain of regex replacements.

Each pass processes all words of a text at once. The passes run on reversed text, where a suffix directly follows a
space and the condition on its stem is a lookahead, so a pass rejects most words at their first character.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from os.path import commonprefix
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.rewriting import let, replace_all

# Irregular words with a fixed stem, exempt from the suffix rules.
FIXED_STEMS = {
    "sky": "sky",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "news": "news",
    "inning": "inning",
    "innings": "inning",
    "outing": "outing",
    "outings": "outing",
    "canning": "canning",
    "cannings": "canning",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}

# Suffixes for steps 2, 3 and 4 of the paper, with the common extensions "bli" and "fulli".
STEP_2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "fulli": "ful",
}
STEP_3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split()
)

_SLOTS_PER_TOKEN = 6
_MIN_STEMMABLE_LENGTH = 3

# Temporary markers used between passes. A y that acts as a consonant is encoded as "Y".
_CONSONANT_Y = "([ aeiouy])y"
_FINISHED_MARKER = "!"
_SUFFIX_REMOVED_MARKER = "~"

# Regex conditions on the reversed stem, matched from its last letter to its first.
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy ]"
_ANY = ""
_EMPTY = r"(?!\S)"
_ONE_LETTER = rf"\S{_EMPTY}"
_SEVERAL_LETTERS = r"\S\S"
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}"
_MEASURE_1_UP = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}"
_MEASURE_2_UP = _MEASURE_1_UP * 2
_ONE_SHORT_SYLLABLE = (
    f"(?:[^aeiouywxY ]{_VOWEL}{_CONSONANT}++|{_CONSONANT}{_VOWEL}){_EMPTY}"
)


class _Rule(NamedTuple):
    suffix: str
    replacement: str
    condition: str


def _ends_with(*suffixes: str) -> str:
    return f"(?={'|'.join(suffix[::-1] for suffix in suffixes)})"


def _build_step_passes(rules: Sequence[_Rule]) -> list[tuple[str, str]]:
    """Build the regex passes for one Porter step, in which only the rules for the longest matching suffix apply.

    Each rule removes some letters and appends others; rules that append the same letters share a pass. The pass that
    appends nothing runs last, because its output may end in another suffix of the same step.
    """
    patterns = defaultdict(list)
    for suffix, replacement, condition in rules:
        if suffix == replacement:
            continue
        longer_suffix_prefixes = [
            rule.suffix.removesuffix(suffix)
            for rule in rules
            if rule.suffix[1:].endswith(suffix)
        ]
        longest_match_guard = (
            f"(?!{_ends_with(*longer_suffix_prefixes)})"
            if longer_suffix_prefixes
            else ""
        )
        common_prefix = commonprefix([suffix, replacement])
        removed, appended = suffix.removeprefix(
            common_prefix
        ), replacement.removeprefix(common_prefix)
        patterns[appended].append(
            f"{removed[::-1]}(?={common_prefix[::-1]}{longest_match_guard}(?:{condition}))"
        )
    return [
        (f" (?:{'|'.join(patterns[appended])})", f" {appended[::-1]}")
        for appended in sorted(patterns, key=len, reverse=True)
    ]


_PASSES = (
    *_build_step_passes(
        [
            _Rule(word, stem + _FINISHED_MARKER, _EMPTY)
            for word, stem in FIXED_STEMS.items()
        ]
    ),
    # Step 1a: plurals.
    *_build_step_passes(
        [
            _Rule("sses", "ss", _ANY),
            _Rule("ies", "ie", _ONE_LETTER),
            _Rule("ies", "i", _ANY),
            _Rule("ss", "ss", _ANY),
            _Rule("s", "", _SEVERAL_LETTERS),
        ]
    ),
    # Step 1b: participles. Then restore a final e (filing -> file) or drop a doubled consonant (hopping -> hop).
    *_build_step_passes(
        [
            _Rule("ied", "ie", _ONE_LETTER),
            _Rule("ied", "i", _ANY),
            _Rule("eed", "ee", _MEASURE_1_UP),
            _Rule("ed", _SUFFIX_REMOVED_MARKER, _HAS_VOWEL),
            _Rule("ing", _SUFFIX_REMOVED_MARKER, _HAS_VOWEL),
        ]
    ),
    *_build_step_passes(
        [
            _Rule(
                _SUFFIX_REMOVED_MARKER,
                "e",
                f"{_ends_with('at', 'bl', 'iz')}|{_ONE_SHORT_SYLLABLE}",
            )
        ]
    ),
    (rf" {_SUFFIX_REMOVED_MARKER}(?:([^aeiouylsz])(?=(?i:\1)))?", " "),
    # Step 1c: a final y after a consonant.
    *_build_step_passes([_Rule("y", "i", _SEVERAL_LETTERS)]),
    # Step 2: double suffixes. The "alli" rule runs first, so the remaining rules also apply to its output.
    *_build_step_passes([_Rule("alli", "al", _MEASURE_1_UP)]),
    *_build_step_passes(
        [_Rule(*pair, _MEASURE_1_UP) for pair in STEP_2_SUFFIXES.items()]
        + [_Rule("logi", "log", _HAS_VOWEL)]
    ),
    # Steps 3 and 4: single suffixes.
    *_build_step_passes(
        [_Rule(*pair, _MEASURE_1_UP) for pair in STEP_3_SUFFIXES.items()]
    ),
    *_build_step_passes(
        [_Rule(suffix, "", _MEASURE_2_UP) for suffix in STEP_4_SUFFIXES]
        + [_Rule("ion", "", _ends_with("s", "t") + _MEASURE_2_UP)]
    ),
    # Step 5: a final e, then a double l.
    *_build_step_passes([_Rule("e", "", f"(?!{_ONE_SHORT_SYLLABLE}){_MEASURE_1_UP}")]),
    *_build_step_passes([_Rule("l", "", _ends_with("l") + _MEASURE_2_UP)]),
)


def stem_words(cleaned: Column | str) -> Column:
    """Stem every word of a cleaned text, or a single token. Angle brackets count as consonants."""
    stemmed = F.reverse(replace_all(_reverse_for_stemming(cleaned), _PASSES))
    return F.trim(
        F.replace(F.replace(stemmed, F.lit(_FINISHED_MARKER)), F.lit("Y"), F.lit("y"))
    )


def _reverse_for_stemming(cleaned: Column | str) -> Column:
    return F.reverse(
        F.regexp_replace(F.concat(F.lit(" "), cleaned, F.lit(" ")), _CONSONANT_Y, "$1Y")
    )


def stem_tokens(tokens: Sequence[str]) -> list[str]:
    """Stem tokens in Python with the same passes, so a task only has to stem the distinct tokens in its batch."""
    reversed_text = re.sub(_CONSONANT_Y, r"\1Y", " ".join(["", *tokens, ""]))[::-1]
    for pattern, replacement in _PASSES:
        reversed_text = re.sub(pattern, replacement, reversed_text)
    return (
        reversed_text[::-1]
        .replace(_FINISHED_MARKER, "")
        .replace("Y", "y")
        .split(" ")[1:-1]
    )


def stem_token(token: str, frequent_tokens: Sequence[str]) -> Column:
    """Stem a column of single tokens, using a lookup table for ``frequent_tokens`` and the regex passes otherwise.

    Spark map lookups are linear scans, so the hash table is built from two array literals instead: tokens and stems.
    On a hash collision, the earliest token keeps the slot.
    """
    slots = [""] * (_SLOTS_PER_TOKEN * len(frequent_tokens) + 1)
    for word in reversed(frequent_tokens):
        slots[crc32(word.encode()) % len(slots)] = word
    stem_by_token = dict(zip(frequent_tokens, stem_tokens(frequent_tokens)))
    slot_index = (F.crc32(token) % len(slots)).cast("int")

    def lookup_slot(values: Iterable[str]) -> Column:
        return F.get(F.split(F.lit(" ".join(values)), " "), slot_index)

    return (
        F.when(F.octet_length(token) < _MIN_STEMMABLE_LENGTH, F.col(token))
        .when(
            lookup_slot(slots) == F.col(token),
            lookup_slot(stem_by_token.get(word, "") for word in slots),
        )
        .otherwise(_stem_if_any_pass_applies(token))
    )


@cache
def _stem_if_any_pass_applies(token: str) -> Column:
    """Stem a token only if a combined regex of the passes matches it, since stemming leaves most tokens unchanged.

    The lambda keeps the passes out of the generated method, which would otherwise be too large for the JVM to compile.
    """
    combined_pattern = rf"\A(?:{'|'.join(pattern for pattern, _ in _PASSES if _SUFFIX_REMOVED_MARKER not in pattern)})"
    return let(
        token,
        lambda word: F.when(
            _reverse_for_stemming(word).rlike(combined_pattern), stem_words(word)
        ).otherwise(word),
    )
