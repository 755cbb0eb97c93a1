"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each rewrite a stream of token classes, and their composition is compiled into one table:

- *insult* rewrites an insult to ``ABUSE``, with a higher weight after an intensifier.
- *target* upweights a clause that is aimed at someone.
- *threat* rewrites a violent verb to ``ABUSE``, with a low weight unless an intent cue precedes it and a person follows.
- *negation* downweights abuse shortly after a negation.
- *reported speech* downweights abuse inside quotation marks and after a reporting verb.

Weights multiply along the cascade. A clause's score is the sum of its ``ABUSE`` arc weights times the weight of its
final arc, so "you are a total idiot" scores much higher than "he is not an idiot" or "she said 'idiot'".
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Symbol(IntEnum):
    """The token class of a word or punctuation mark."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENSIFIER = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    SAYING = 7
    QUOTE = 8
    POSSESSIVE = 9
    PERSON = 10
    ABUSE = 11
    CLAUSE_END = 12
    LINE_END = 13


Arc = tuple[Hashable, Symbol, float]

_INTENT_WINDOW = 4
_NEGATION_WINDOW = 3


class Transducer(NamedTuple):
    """A deterministic weighted transducer. ``arc(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, feeding this one's output into ``other``."""

        def composed_arc(state: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arc(state[0], symbol)
            second_state, output, second_weight = other.arc(state[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), composed_arc)


def _insult_transition(intensified: bool, symbol: Symbol) -> Arc:
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, 1.5 if intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Score a threat, deferring most of the weight to the verb's object ("will hurt you", "will hurt your family")."""
    reach, expects_object = state
    if symbol == Symbol.VIOLENCE:
        return (reach, reach > 0), Symbol.ABUSE, 0.1
    reach = _update_cue_window(reach, symbol, Symbol.INTENT, _INTENT_WINDOW)
    if expects_object and symbol in (Symbol.TARGET, Symbol.PERSON):
        return (reach, False), Symbol.ABUSE, 1.15
    return (reach, expects_object and symbol == Symbol.POSSESSIVE), symbol, 1.0


def _target_transition(aimed: bool, symbol: Symbol) -> Arc:
    if symbol >= Symbol.CLAUSE_END:
        return False, symbol, 2.0 if aimed else 1.0
    return aimed or symbol in (Symbol.TARGET, Symbol.POSSESSIVE), symbol, 1.0


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    weight = 0.15 if reach and symbol == Symbol.ABUSE else 1.0
    return (
        _update_cue_window(reach, symbol, Symbol.NEGATION, _NEGATION_WINDOW),
        symbol,
        weight,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    in_quotes, is_reported = state
    weight = 0.2 if (in_quotes or is_reported) and symbol == Symbol.ABUSE else 1.0
    in_quotes = symbol != Symbol.LINE_END and in_quotes != (symbol == Symbol.QUOTE)
    return (
        (
            in_quotes,
            symbol < Symbol.CLAUSE_END and (is_reported or symbol == Symbol.SAYING),
        ),
        symbol,
        weight,
    )


def _update_cue_window(
    reach: int, symbol: Symbol, cue: Symbol, window_size: int
) -> int:
    """Return the number of tokens left in a cue's window, which closes at the end of the clause."""
    if symbol == cue:
        return window_size
    return 0 if symbol >= Symbol.CLAUSE_END else max(reach - 1, 0)


class Grammar:
    """A transducer compiled into lookup tables over its reachable states."""

    def __init__(self, transducer: Transducer):
        states, arcs = [transducer.start], []
        for state in states:
            arcs.append([transducer.arc(state, symbol) for symbol in Symbol])
            states += [
                next_state
                for next_state in dict.fromkeys(arc[0] for arc in arcs[-1])
                if next_state not in states
            ]
        self._next = [[states.index(arc[0]) for arc in row] for row in arcs]
        self._outputs = np.array([[arc[1] for arc in row] for row in arcs])
        self._weights = np.array([[arc[2] for arc in row] for row in arcs])

    def score_clauses(
        self, symbols: np.ndarray, strengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and score of each abusive clause.

        Args:
            symbols: complete lines, each terminated by ``LINE_END``.
            strengths: the lexicon weight of each token.
        """
        # The state resets on every line, so lines with no insult or violence token can be skipped.
        is_line_end = symbols == Symbol.LINE_END
        line_ids = np.cumsum(is_line_end) - is_line_end
        is_candidate_line = (
            np.bincount(
                line_ids, (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
            )
            > 0
        )
        positions = np.flatnonzero(is_candidate_line[line_ids])
        inputs = symbols[positions]
        transitions = self._next
        states = np.fromiter(
            accumulate(
                inputs.tolist(),
                lambda state, symbol: transitions[state][symbol],
                initial=0,
            ),
            np.int64,
        )
        outputs = self._outputs[states[:-1], inputs]
        weights = self._weights[states[:-1], inputs]
        is_clause_end = outputs >= Symbol.CLAUSE_END
        abuse_scores = np.bincount(
            np.cumsum(is_clause_end) - is_clause_end,
            (outputs == Symbol.ABUSE) * weights * strengths[positions],
        )
        return (
            positions[is_clause_end][abuse_scores > 0],
            (abuse_scores * weights[is_clause_end])[abuse_scores > 0],
        )


ABUSE_GRAMMAR = Grammar(
    reduce(
        Transducer.then,
        [
            Transducer(False, _insult_transition),
            Transducer(False, _target_transition),
            Transducer((0, False), _threat_transition),
            Transducer(0, _negation_transition),
            Transducer((False, False), _reported_speech_transition),
        ],
    )
)
