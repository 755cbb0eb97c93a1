"""Licence expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0 AND Zlib)``, and the terms they come to.

``WITH`` binds tighter than ``AND``, and that tighter than ``OR``, as the SPDX specification has it. A user may pick
either side of ``OR``, so the milder counts; both sides of ``AND`` apply, so the stricter does.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from tonemill.llm.license_terms import LINKING_EXCEPTIONS, UNKNOWN, License, Terms

PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

_TOKEN_PATTERN = re.compile(
    r"[ \t]*+([()]|(?:DocumentRef-[\w.-]++:)?[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?)"
)
_EXCEPTIONS = {name.lower() for name in LINKING_EXCEPTIONS}


class Token(NamedTuple):
    """An operator, a parenthesis, an exception identifier or, if ``license`` is set, a licence identifier."""

    text: str
    license: License | None = None


def parse_expression(
    text: str, start: int, known_licenses: Mapping[str, License]
) -> tuple[list[Token], int]:
    """Parse the longest well-formed single-line expression at ``start``, returning its tokens and end offset.

    The expression may be followed by prose, so an operator that is not upper-case must precede a known identifier.

    Args:
        known_licenses: licences keyed by lower-case identifier. Any other identifier is a licence with unknown terms.
    """
    tokens = []
    depth = 0
    expects_operand = True
    in_prose = False
    pos, last_valid = start, (0, start)
    while match := _TOKEN_PATTERN.match(text, pos):
        word, pos = match[1], match.end()
        name = word.lower().removesuffix("+")
        expects_exception = bool(tokens) and tokens[-1].text == "WITH"
        if word.upper() in PRECEDENCE:
            if expects_operand or (word.upper() == "WITH" and not tokens[-1].license):
                break
            token = Token(word.upper())
            expects_operand = True
            in_prose = not word.isupper()
        elif word == "(":
            if not expects_operand or expects_exception:
                break
            token, depth = Token(word), depth + 1
        elif word == ")":
            if expects_operand or not depth:
                break
            token, depth = Token(word), depth - 1
        else:
            if not expects_operand or (
                in_prose
                and name not in (_EXCEPTIONS if expects_exception else known_licenses)
            ):
                break
            token = Token(
                word, None if expects_exception else known_licenses.get(name, UNKNOWN)
            )
            expects_operand = False
        tokens.append(token)
        if not expects_operand and not depth:
            last_valid = len(tokens), pos
    return tokens[: last_valid[0]], last_valid[1]


def to_postfix(tokens: Iterable[Token]) -> Iterator[Token]:
    """Convert a well-formed expression to postfix order using Dijkstra's shunting-yard algorithm."""
    operator_stack = []
    for token in tokens:
        if token.text in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1].text, 0) >= PRECEDENCE[token.text]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        elif token.text == "(":
            operator_stack.append(token)
        elif token.text == ")":
            while (operator := operator_stack.pop()).text != "(":
                yield operator
        else:
            yield token
    yield from reversed(operator_stack)


def evaluate(tokens: Iterable[Token]) -> Terms:
    """Return the least restrictive terms a well-formed expression allows, or ``UNSTATED`` if it has no tokens."""
    operands = []
    for token in to_postfix(tokens):
        if token.text not in PRECEDENCE:
            operands.append(
                token.license.terms if token.license else token.text.lower()
            )
            continue
        right, left = operands.pop(), operands.pop()
        if token.text == "WITH":
            operands.append(
                Terms.WEAK_COPYLEFT
                if left == Terms.COPYLEFT and right in _EXCEPTIONS
                else left
            )
        else:
            operands.append(
                min(left, right) if token.text == "OR" else max(left, right)
            )
    return operands[0] if operands else Terms.UNSTATED


def format_expression(tokens: Iterable[Token]) -> str:
    """Format tokens as an expression string."""
    return (
        " ".join(token.text for token in tokens).replace("( ", "(").replace(" )", ")")
    )
