"""A weighted finite-state grammar for detecting abusive clauses.

"You are an idiot", "you are not an idiot" and "he called me an idiot" contain the same insult,
but only the first is abuse. Five small transducers each detect one such contextual feature, and
a sixth reduces each clause to the single *pattern* it matches. They are composed into one
transition table before the job runs, so each word costs one lookup. The weight of a text is its
path weight: the sum of the weights of the patterns emitted along the path.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """The role of a word or punctuation mark in a clause. Attacks come last, in increasing severity.

    A term learned from labels is ``ABUSE`` if it is very rare in clean texts, otherwise ``SUSPECT``.
    """

    WORD = 0
    PAUSE = 1
    STOP = 2
    QUOTE = 3
    REPORTING = 4
    NEGATION = 5
    TARGET = 6
    INTENT = 7
    INTENSIFIER = 8
    HARM = 9
    SUSPECT = 10
    INSULT = 11
    TIRADE = 12
    THREAT = 13
    ABUSE = 14


class Stance(IntEnum):
    """How strongly the writer endorses an attack."""

    NEGATED = 0
    REPORTED = 1
    ASSERTED = 2


class Token(NamedTuple):
    """An element of the transducer alphabet. A pattern is a token that summarizes a clause."""

    symbol: Symbol
    stance: Stance = Stance.ASSERTED
    aimed: bool = False

    @property
    def name(self) -> str:
        """Such as "reported aimed insult"."""
        return f"{self.stance.name} {'aimed' if self.aimed else 'unaimed'} {self.symbol.name}".lower()


CLAUSE_ENDS = (Symbol.PAUSE, Symbol.STOP)
NEGATION_WINDOW = 4  # words
_ESCALATED_SYMBOLS = {Symbol.INSULT: Symbol.TIRADE, Symbol.SUSPECT: Symbol.ABUSE}

# Toxicity priors before training: the log-odds of a text without attacks, the log-odds each
# attack adds as (untargeted, targeted), and the factor by which each stance scales that weight.
PRIOR_BIAS = -3.0
PRIOR_ATTACK_WEIGHTS = {
    Symbol.HARM: (0.0, 1.0),
    Symbol.SUSPECT: (2.5, 5.0),
    Symbol.INSULT: (1.5, 5.0),
    Symbol.TIRADE: (2.5, 6.0),
    Symbol.THREAT: (1.0, 6.5),
    Symbol.ABUSE: (7.0, 8.0),
}
PRIOR_STANCE_FACTORS = {
    Stance.NEGATED: 0.0,
    Stance.REPORTED: 0.25,
    Stance.ASSERTED: 1.0,
}

PATTERNS = tuple(
    Token(attack, stance, aimed)
    for attack in PRIOR_ATTACK_WEIGHTS
    for stance in Stance
    for aimed in (False, True)
)
PRIOR_WEIGHTS = tuple(
    PRIOR_ATTACK_WEIGHTS[attack][aimed] * PRIOR_STANCE_FACTORS[stance]
    for attack, stance, aimed in PATTERNS
)


class Transducer(NamedTuple):
    """A deterministic transducer: ``step`` maps a state and a token to the next state and an output."""

    start: Hashable
    step: Callable[[Hashable, Token], tuple[Hashable, Token | None]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second``. Its states are pairs."""

    def step(states: tuple, token: Token) -> tuple[tuple, Token | None]:
        first_state, intermediate = first.step(states[0], token)
        second_state, output = second.step(states[1], intermediate)
        return (first_state, second_state), output

    return Transducer((first.start, second.start), step)


def _mark_reported_speech(
    state: tuple[bool, bool], token: Token
) -> tuple[tuple[bool, bool], Token]:
    """Mark tokens as reported inside quotes, and from a reporting verb to the end of the sentence."""
    quoted, attributed = state
    quoted ^= token.symbol == Symbol.QUOTE
    attributed = token.symbol == Symbol.REPORTING or (
        attributed and token.symbol != Symbol.STOP
    )
    return (quoted, attributed), (
        token._replace(stance=Stance.REPORTED) if quoted or attributed else token
    )


def _mark_negation(reach: int, token: Token) -> tuple[int, Token]:
    """Mark up to ``NEGATION_WINDOW`` tokens after a negation as negated, within the same clause."""
    if token.symbol == Symbol.NEGATION:
        return NEGATION_WINDOW, token
    if not reach or token.symbol in CLAUSE_ENDS:
        return 0, token
    return reach - 1, token._replace(stance=Stance.NEGATED)


def _escalate_insult(primed: bool, token: Token) -> tuple[bool, Token]:
    """Escalate an insult or suspect term that follows an intensifier or another such term in its clause."""
    output = (
        token._replace(symbol=_ESCALATED_SYMBOLS.get(token.symbol, token.symbol))
        if primed
        else token
    )
    is_trigger = (
        token.symbol == Symbol.INTENSIFIER or token.symbol in _ESCALATED_SYMBOLS
    )
    return is_trigger or (primed and token.symbol not in CLAUSE_ENDS), output


def _detect_threat(intended: bool, token: Token) -> tuple[bool, Token]:
    """Mark a harm term as a threat if it follows a stated intent or wish in the same clause."""
    is_threat = intended and token.symbol == Symbol.HARM
    intended = token.symbol == Symbol.INTENT or (
        intended and token.symbol not in CLAUSE_ENDS
    )
    return intended, token._replace(symbol=Symbol.THREAT) if is_threat else token


def _detect_target(seen: bool, token: Token) -> tuple[bool, Token]:
    """Set ``aimed`` on the clause-ending token if the clause addresses or refers to a person."""
    if token.symbol in CLAUSE_ENDS:
        return False, token._replace(aimed=seen)
    return seen or token.symbol == Symbol.TARGET, token


def _summarize_clause(
    worst: Token | None, token: Token
) -> tuple[Token | None, Token | None]:
    """At the end of a clause, emit its top attack, if any, ranked by stance and then severity."""
    if token.symbol in CLAUSE_ENDS:
        return None, worst and worst._replace(aimed=token.aimed)
    if token.symbol in PRIOR_ATTACK_WEIGHTS:
        return (
            max(
                worst or token, token, key=lambda attack: (attack.stance, attack.symbol)
            ),
            None,
        )
    return worst, None


CASCADE = (
    Transducer((False, False), _mark_reported_speech),
    Transducer(0, _mark_negation),
    Transducer(False, _escalate_insult),
    Transducer(False, _detect_threat),
    Transducer(False, _detect_target),
    Transducer(None, _summarize_clause),
)


class Grammar:
    """Transition table for a transducer's reachable states, indexed by state and input symbol."""

    def __init__(self, transducer: Transducer):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[list[tuple[int, int | None]]] = []
        for state in states:
            self._arcs.append([])
            for symbol in Symbol:
                next_state, pattern = transducer.step(state, Token(symbol))
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                self._arcs[-1].append(
                    (state_ids[next_state], pattern and PATTERNS.index(pattern))
                )

    def match(self, symbols: Iterable[Symbol]) -> Iterator[int]:
        """Yield the index into ``PATTERNS`` for each matching clause in a line."""
        state = 0
        for symbol in (*symbols, Symbol.STOP):
            state, pattern_index = self._arcs[state][symbol]
            if pattern_index is not None:
                yield pattern_index


@cache
def clause_grammar() -> Grammar:
    """Compose the transducers in ``CASCADE`` into a single grammar."""
    return Grammar(reduce(compose, CASCADE))
