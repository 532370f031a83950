"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps tokens to symbols. Five small transducers, composed into one, detect insults and threats and weight
each match by whether it is targeted, negated or reported speech. A clause scores 1 - exp(-sum of match weights),
so the same word scores high in "you idiot" and low in "he is no idiot".
"""

import math
import re
from collections.abc import Iterator, Mapping
from functools import reduce

from quotemill.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATOR = "negator"
REPORT = "report"
QUOTE = "quote"
STOP = "stop"
BREAK = "break"
ABUSE = "abuse"
_ALPHABET = (
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATOR,
    REPORT,
    QUOTE,
    STOP,
    BREAK,
    ABUSE,
)
_CLAUSE_ENDS = (STOP, BREAK)

# The scope in tokens of a negator, intent or target, and the weight multiplier for each pattern.
_CONTEXT_WINDOW = 4
_PILED_UP = 1.5
_THREATENED = 3.0
_TARGETED = 3.0
_NEGATED = 0.05
_REPORTED = 0.1

_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.!?;\n"“”«»]""")

# English seed words and punctuation by symbol. Insults in other languages are learned from labels.
_SEED_TOKENS = {
    INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag",
    VIOLENCE: "hurt kill murder punch shoot stab strangle",
    INTENT: "gonna i'll we'll will shall",
    TARGET: "you you're your yourself he he's him she she's her they they're them",
    NEGATOR: "no not never nobody hardly ain't aren't don't isn't wasn't won't wouldn't",
    REPORT: "said says wrote writes called claimed quoted reported shouted told",
    QUOTE: '" “ ” « »',
    STOP: ". ! ? ; but",
}

Lexicon = Mapping[str, tuple[str, float]]

SEED_LEXICON: Lexicon = {"\n": (BREAK, 1.0)} | {
    token: (symbol, 1.0)
    for symbol, tokens in _SEED_TOKENS.items()
    for token in tokens.split()
}


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, clause delimiters and quotation marks."""
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


class Grammar:
    """The composed transducer and a `lexicon` that maps each token to its symbol and weight."""

    def __init__(self, lexicon: Lexicon = SEED_LEXICON):
        self.lexicon = dict(lexicon)
        self._triggers = {
            token
            for token, (symbol, _) in lexicon.items()
            if symbol in (INSULT, VIOLENCE)
        }
        rules = (
            (_insult_transition, False),
            (_threat_transition, (0, False)),
            (_target_transition, 0),
            (_negation_transition, 0),
            (_reported_speech_transition, (False, False)),
        )
        self.transducer = reduce(
            Transducer.compose,
            (Transducer.from_rule(*rule, _ALPHABET) for rule in rules),
        )

    def matched_clauses(self, tokens: list[str]) -> Iterator[tuple[float, slice]]:
        """Yield the score and token slice of each clause that contains an insult or a threat."""
        if self._triggers.isdisjoint(tokens):
            return
        entries = [
            *(self.lexicon.get(token, (WORD, 1.0)) for token in tokens),
            (BREAK, 1.0),
        ]
        start, total = 0, 0.0
        for index, (output_symbol, weight) in enumerate(
            self.transducer.run(symbol for symbol, _ in entries)
        ):
            if output_symbol == ABUSE:
                total += weight * entries[index][1]
            elif output_symbol in _CLAUSE_ENDS:
                if total:
                    yield -math.expm1(-total), slice(start, index)
                start, total = index + 1, 0.0


def _insult_transition(follows_insult: bool, symbol: str) -> Arc:
    """Emit ABUSE for an insult, with a higher weight if it directly follows another insult."""
    if symbol == INSULT:
        return True, ABUSE, _PILED_UP if follows_insult else 1.0
    return False, symbol, 1.0


def _threat_transition(state: tuple[int, bool], symbol: str) -> Arc:
    """Emit ABUSE for intent, then violence directly followed by a target. Ignore violence alone ("kill the job")."""
    reach, expects_target = state
    if expects_target and symbol == TARGET:
        return (0, False), ABUSE, _THREATENED
    return (
        (
            _advance_context_window(reach, symbol, INTENT),
            symbol == VIOLENCE and reach > 0,
        ),
        symbol,
        1.0,
    )


def _target_transition(reach: int, symbol: str) -> Arc:
    """Upweight abuse in the context window after a target, treating it as directed at that person."""
    return (
        _advance_context_window(reach, symbol, TARGET),
        symbol,
        _TARGETED if reach and symbol == ABUSE else 1.0,
    )


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight abuse in the context window after a negator."""
    return (
        _advance_context_window(reach, symbol, NEGATOR),
        symbol,
        _NEGATED if reach and symbol == ABUSE else 1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Downweight abuse after a reporting verb in the same clause, or inside quotes opened on the same line."""
    is_reported, is_quoted = state
    next_reported = (is_reported or symbol == REPORT) and symbol not in _CLAUSE_ENDS
    next_quoted = is_quoted != (symbol == QUOTE) and symbol != BREAK
    return (
        (next_reported, next_quoted),
        symbol,
        _REPORTED if any(state) and symbol == ABUSE else 1.0,
    )


def _advance_context_window(reach: int, symbol: str, trigger_symbol: str) -> int:
    if symbol == trigger_symbol:
        return _CONTEXT_WINDOW
    return 0 if symbol in _CLAUSE_ENDS else max(reach - 1, 0)
