"""License detection for documents.

A single Aho-Corasick automaton matches all notice phrases and the SPDX tag in one pass over the normalized words. The
expression following a tag is parsed from the original text. All findings in a document are then combined into one
license expression, which is evaluated to get the document's usage terms. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tonemill.llm import tasks
from tonemill.llm.license_expressions import (
    Token,
    evaluate,
    parse_expression,
    format_expression,
)
from tonemill.llm.license_terms import LICENSES, SPDX_TAG, UNKNOWN, License, Terms

# Words consist of ASCII alphanumerics and non-ASCII bytes. Lowercase A-Z and map all non-word bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_TAG_SEPARATOR = re.compile(r"""["']?[ \t]*+[:=][ \t]*+["']?""")
# Two notices are alternatives if at most this many words separate them and one of those words is "or".
_MAX_CHOICE_GAP_WORDS = 6
_LATER_VERSION = re.compile(" or (?:at your option )?(?:any )?(?:later|newer) ")
_SENTENCE_END = re.compile(r"[.!?]\s|\n\s*\n")
_REPORT_SCHEMA = (
    "n_words bigint, findings array<struct<phrase string, word bigint, start bigint, end bigint, expression string, "
    "labels array<string>, superseded boolean>>, labels array<string>, expression string, terms string, score double"
)


def scan_licenses(
    docs: DataFrame, name: str = "license", licenses: Sequence[License] = LICENSES
) -> DataFrame:
    """Scan the full ``text`` of each row for licenses and add a struct column with these fields:

    - ``n_words``: the word count.
    - ``findings``: every notice and tag in order, with its ``phrase``, the index of its first ``word``, its ``start``
      and ``end`` offsets in code points, and its ``expression`` and ``labels``. When findings overlap, the one that
      ends last (the longest on a tie) is kept and the others are marked ``superseded``.
    - ``labels``: the sorted, distinct labels of the findings that are not superseded.
    - ``expression``: those findings joined by ``OR`` where the text offers a choice and by ``AND`` otherwise. A
      rights-reserved notice is omitted if a license is also present, since it customarily precedes one. Null if there
      are no findings.
    - ``terms``: the evaluated expression, as the lowercase name of a :class:`Terms` member.
    - ``score``: the terms on a scale from 0 (nothing stated) to 1 (all rights reserved).

    A tag with no parsable expression is reported as an unknown license. Null text is treated as empty. All rows,
    including duplicates, and all columns are preserved, except that an existing column called ``name`` is replaced.
    Empty input returns an empty DataFrame.
    """
    tasks.prepare_workers(docs.sparkSession)
    report_schema, licenses = StructType.fromDDL(_REPORT_SCHEMA), tuple(licenses)
    arrow_type = to_arrow_type(report_schema)

    def scan(texts: pa.Array) -> pa.Array:
        scanner = _get_scanner(licenses)
        return pa.array(
            [scanner.report(text.as_py() or "") for text in texts], arrow_type
        )

    return docs.withColumn(
        name, F.arrow_udf(scan, report_schema).asNondeterministic()("text")
    )


def filter_by_license(docs: DataFrame, strictest: Terms = Terms.COPYLEFT) -> DataFrame:
    """Return the rows whose terms are no stricter than ``strictest``, unchanged. Rows with no stated terms are kept."""
    report_col = tasks.unique_column_name(docs, "license")
    allowed_terms = [terms.name.lower() for terms in Terms if terms <= strictest]
    return (
        scan_licenses(docs, report_col)
        .where(F.col(report_col)["terms"].isin(allowed_terms))
        .drop(report_col)
    )


class _Finding(NamedTuple):
    """A matched notice or tag, spanning code points ``[start, end)`` and words ``[word, next_word)``."""

    start: int
    end: int
    word: int
    next_word: int
    phrase: str
    tokens: list[Token]

    @property
    def labels(self) -> list[str]:
        return sorted({token.license.label for token in self.tokens if token.license})


class _Scanner:
    def __init__(self, licenses: Sequence[License]):
        self._known = {
            identifier.lower(): lic
            for lic in licenses
            for identifier in lic.identifiers
        }
        self._automaton = ahocorasick.Automaton()
        for phrase, lic in [
            (SPDX_TAG, None),
            *((phrase, lic) for lic in licenses for phrase in lic.phrases),
        ]:
            normalized = b" ".join(
                phrase.encode().translate(_NORMALIZATION_TABLE).split()
            )
            for spelling in {normalized, normalized.replace(b"license", b"licence")}:
                self._automaton.add_word(
                    _to_search_string(spelling), (spelling.decode(), len(spelling), lic)
                )
        self._automaton.make_automaton()

    def report(self, text: str) -> tuple:
        normalized = text.encode().translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matches = list(self._automaton.iter(_to_search_string(b" ".join(words))))
        findings = (
            sorted(
                self._located(text, normalized, matches), key=lambda f: (f.start, f.end)
            )
            if matches
            else []
        )
        active_indices = _find_unsuperseded_indices(findings)
        tokens = _combine_findings(
            [findings[i] for i in sorted(active_indices)], text, words
        )
        records = [
            (
                f.phrase,
                f.word,
                f.start,
                f.end,
                format_expression(f.tokens),
                f.labels,
                i not in active_indices,
            )
            for i, f in enumerate(findings)
        ]
        labels = sorted({label for i in active_indices for label in findings[i].labels})
        terms = evaluate(tokens)
        return (
            len(words),
            records,
            labels,
            format_expression(tokens) or None,
            terms.name.lower(),
            terms / Terms.RESERVED,
        )

    def _located(
        self, text: str, normalized: bytes, matches: list[tuple]
    ) -> Iterator[_Finding]:
        """Map automaton matches to word indices and code point offsets, and parse the expression after each tag."""
        text_bytes = np.frombuffer(normalized, np.uint8)
        starts, ends = (
            np.flatnonzero(np.diff(text_bytes != 0x20, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        space_offsets = tasks.lengths_to_offsets(ends - starts + 1)
        continuation_bytes = np.flatnonzero(text_bytes & 0xC0 == 0x80)
        starts = starts - continuation_bytes.searchsorted(starts)
        ends = ends - continuation_bytes.searchsorted(ends)
        for match_end, (phrase, length, lic) in matches:
            word, next_word = space_offsets.searchsorted(
                [match_end - length - 1, match_end]
            ).tolist()
            start = int(starts[word])
            end = int(ends[next_word - 1])
            if lic:
                yield _Finding(
                    start, end, word, next_word, phrase, [Token(lic.label, lic)]
                )
            elif separator := _TAG_SEPARATOR.match(text, end):
                tokens, end = parse_expression(text, separator.end(), self._known)
                tokens = tokens or [Token(UNKNOWN.label, UNKNOWN)]
                yield _Finding(
                    start, end, word, int(starts.searchsorted(end)), phrase, tokens
                )


@cache
def _get_scanner(licenses: tuple[License, ...]) -> _Scanner:
    return _Scanner(licenses)


def _to_search_string(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _find_unsuperseded_indices(findings: list[_Finding]) -> set[int]:
    """Return the indices of findings that are not superseded. For example, "CC BY-NC-SA" supersedes "CC BY-NC"."""
    active_indices, next_start = set(), float("inf")
    for i in sorted(
        range(len(findings)), key=lambda i: (-findings[i].end, findings[i].start)
    ):
        if findings[i].end <= next_start:
            active_indices.add(i)
            next_start = findings[i].start
    return active_indices


def _combine_findings(
    findings: list[_Finding], text: str, words: list[bytes]
) -> list[Token]:
    """Combine a document's findings into a single expression, deduplicating repeated clauses."""
    choices: list[dict[str, list[Token]]] = []
    for prev, curr in zip([None, *findings], findings):
        if not (
            prev
            and _is_license_choice(
                text[prev.end : curr.start], words[prev.next_word : curr.word]
            )
        ):
            choices.append({})
        choices[-1][format_expression(curr.tokens)] = curr.tokens
    clauses = {
        tuple(choice): _join_expressions(list(choice.values()), "OR")
        for choice in choices
    }.values()
    grants = [tokens for tokens in clauses if evaluate(tokens) != Terms.RESERVED]
    return _join_expressions(grants or list(clauses), "AND")


def _is_license_choice(gap_text: str, gap_words: list[bytes]) -> bool:
    if len(gap_words) > _MAX_CHOICE_GAP_WORDS or _SENTENCE_END.search(gap_text):
        return False
    return " or " in _LATER_VERSION.sub(" ", _to_search_string(b" ".join(gap_words)))


def _join_expressions(expressions: list[list[Token]], operator: str) -> list[Token]:
    if len(expressions) == 1:
        return expressions[0]
    operands = (
        tokens if len(tokens) == 1 else [Token("("), *tokens, Token(")")]
        for tokens in expressions
    )
    return list(
        chain.from_iterable([Token(operator), *operand] for operand in operands)
    )[1:]
