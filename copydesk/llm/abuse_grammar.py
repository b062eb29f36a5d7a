"""A weighted finite-state grammar for detecting abusive clauses.

Five small deterministic transducers process a text's token roles. Each rewrites a role or passes
it through and emits a weight; the weights are multiplied. The composed transducer assigns a context
weight to every insult and threat, and a clause weight to the end of every clause containing one.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce


class Role(IntEnum):
    WORD = 0
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATOR = auto()
    SPEECH = auto()
    QUOTE = auto()
    CLAUSE_END = auto()
    SENTENCE_END = auto()
    LINE_END = auto()
    # These roles are only emitted by transducers.
    ABUSE = auto()
    THREAT = auto()
    MATCH = auto()


LINE_MARK = "¶"
# Closed word classes in English, German, French and Spanish. Insults are learned instead.
WORDS_BY_ROLE = {
    Role.INTENSIFIER: "such so total totally complete utter absolute fucking damn völlig tellement",
    Role.INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    Role.VIOLENCE: "kill murder hurt stab shoot strangle beat punch töten umbringen tuer matar",
    Role.TARGET: "you your you're yourself u him her them du dich dir euch tu toi vous tú usted",
    Role.NEGATOR: "not never no nobody isn't aren't wasn't don't won't nicht kein nie pas nunca",
    Role.SPEECH: "said says called calls wrote writes claimed told shouted sagte nannte dit dijo",
    Role.QUOTE: '" “ ” „ « »',
    Role.CLAUSE_END: ", ; : but aber mais pero",
    Role.SENTENCE_END: ". ! ?",
    Role.LINE_END: LINE_MARK,
}

_BOUNDARY_ROLES = (Role.CLAUSE_END, Role.SENTENCE_END, Role.LINE_END)
_HIT_ROLES = (Role.ABUSE, Role.THREAT)
_SCOPE_TOKENS = 3


@dataclass(frozen=True)
class ContextWeights:
    """Score multipliers for the contexts in which an insult or threat can occur."""

    intensified: float = 1.5
    threat: float = 2.0
    negated: float = 0.05
    reported: float = 0.1
    targeted: float = 2.0
    aimless_threat: float = 0.05


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose ``step`` maps (state, role) to (next state, role, weight)."""

    start: Hashable
    step: Callable[[Hashable, Role], tuple[Hashable, Role, float]]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def step(states, role):
            first_state, first_output, first_weight = self.step(states[0], role)
            second_state, second_output, second_weight = other.step(
                states[1], first_output
            )
            return (
                (first_state, second_state),
                second_output,
                first_weight * second_weight,
            )

        return Transducer((self.start, other.start), step)


def _remaining_scope(remaining: int, role: Role, trigger: Role) -> int:
    """Return the number of tokens left in the trigger's scope after consuming ``role``."""
    if role == trigger:
        return _SCOPE_TOKENS
    return 0 if role in _BOUNDARY_ROLES else max(remaining - 1, 0)


def insults(weights: ContextWeights) -> Transducer:
    def step(is_intensified, role):
        if role == Role.INSULT:
            return True, Role.ABUSE, weights.intensified if is_intensified else 1
        return role == Role.INTENSIFIER, role, 1

    return Transducer(False, step)


def threats(weights: ContextWeights) -> Transducer:
    """Tag a violence token as a threat only when it closely follows an intent token."""

    def step(remaining, role):
        if role == Role.VIOLENCE and remaining:
            return 0, Role.THREAT, weights.threat
        return _remaining_scope(remaining, role, Role.INTENT), role, 1

    return Transducer(0, step)


def negation(weights: ContextWeights) -> Transducer:
    def step(remaining, role):
        is_negated = remaining and role in _HIT_ROLES
        return (
            _remaining_scope(remaining, role, Role.NEGATOR),
            role,
            weights.negated if is_negated else 1,
        )

    return Transducer(0, step)


def reported_speech(weights: ContextWeights) -> Transducer:
    """Downweight hits in quotes (limited to one line) and reported speech (to one sentence)."""

    def step(state, role):
        is_quoted, is_reported = state
        weight = (
            weights.reported if role in _HIT_ROLES and (is_quoted or is_reported) else 1
        )
        is_quoted = role != Role.LINE_END and is_quoted != (role == Role.QUOTE)
        is_reported = role == Role.SPEECH or (
            is_reported and role not in _BOUNDARY_ROLES[1:]
        )
        return (is_quoted, is_reported), role, weight

    return Transducer((False, False), step)


def targets(weights: ContextWeights) -> Transducer:
    """Emit ``MATCH`` at the end of each clause with a hit, weighted by whether it has a target."""

    def step(seen, role):
        if role not in _BOUNDARY_ROLES:
            return seen | ({role} & {Role.TARGET, *_HIT_ROLES}), role, 1
        if seen.isdisjoint(_HIT_ROLES):
            return frozenset(), role, 1
        untargeted_weight = 1 if Role.ABUSE in seen else weights.aimless_threat
        return (
            frozenset(),
            Role.MATCH,
            weights.targeted if Role.TARGET in seen else untargeted_weight,
        )

    return Transducer(frozenset(), step)


class Grammar:
    """All five transducers composed and compiled into a transition table of reachable states."""

    def __init__(self, weights: ContextWeights = ContextWeights()):
        factories = (insults, threats, negation, reported_speech, targets)
        transducer = reduce(
            Transducer.then, (factory(weights) for factory in factories)
        )
        states = [transducer.start]
        self.arcs: list[list[tuple[int, int, float]]] = []
        for state in states:
            transitions = [
                transducer.step(state, role) for role in Role if role < Role.ABUSE
            ]
            states += dict.fromkeys(
                dst for dst, _, _ in transitions if dst not in states
            )
            self.arcs.append(
                [
                    (states.index(dst), int(role), weight)
                    for dst, role, weight in transitions
                ]
            )

    def clause_scores(
        self, roles: Iterable[int], severities: Iterable[float]
    ) -> Iterator[float]:
        """Yield the score of each matched clause. ``roles`` must end with a boundary role."""
        state, clause_score = 0, 0.0
        for role, severity in zip(roles, severities):
            state, output_role, weight = self.arcs[state][role]
            if output_role == Role.MATCH:
                yield clause_score * weight
                clause_score = 0.0
            elif output_role >= Role.ABUSE:
                clause_score += severity * weight
