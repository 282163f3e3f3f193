"""Weighted grammar for detecting verbal attacks, composed from five finite-state transducers over word classes.

A clause matches if one of its words is the head of an insult or a threat. A bare insult has weight 1. The weight
increases with a target or additional abusive words, and decreases if the attack is negated, quoted or reported.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick

from rosterflow.llm.transducers import Arc, Transducer

WORD = re.compile(r"\w+(?:'\w+)?")
STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 9)

INSULT = "insult"
THREAT = "threat"
ABUSE = "abuse"
HARM = "harm"
INTENT = "intent"
SPEAKER = "speaker"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
LINK = "link"
OTHER = "other"
_ALPHABET = [
    INSULT,
    THREAT,
    ABUSE,
    HARM,
    INTENT,
    SPEAKER,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    LINK,
    OTHER,
]
_HEAD_SYMBOLS = (INSULT, THREAT)

# Common words for each class, in English, German, French and Spanish. Learned insults extend the seed list.
_SEED_INSULTS = (
    "asshole bastard idiot idiots imbecile jerk moron morons scumbag stupid".split()
)
_CUE_WORDS = {
    HARM: "kill murder hurt beat shoot stab strangle destroy töten umbringen tuer frapper matar golpear",
    INTENT: "will i'll we'll shall gonna going wanna want should werde werden vais allons voy vamos",
    SPEAKER: "i i've we we've ich wir je j'ai nous yo",
    TARGET: "you you're your yourself yourselves u du dich dir euch tu toi vous tú eres usted",
    NEGATION: "not never no isn't aren't wasn't won't wouldn't don't nicht kein keine nie pas jamais nunca",
    REPORT: "said says wrote called told claimed quoted according sagte nannte dit selon dijo según",
    QUOTE: '" “ ” „ « »',
    LINK: "a an the am is are was be to so such very really ever bist ist ein eine es est êtes un une una",
}
_CUE_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in _CUE_WORDS.items() for word in words.split()
}

_TOKEN = re.compile(rf'{WORD.pattern}|["“”„«»]')
_CLAUSE = re.compile(r"[^.!?;\n]+")
# A quotation spans sentences only if it is closed within its paragraph; an unmatched quote affects only its own clause.
_QUOTATION = re.compile(r'"[^"\n]*"|[“„][^“”„\n]*[“”]|«[^«»\n]*»')
_MAX_INTENT_DISTANCE = 4


def _threat_arcs(gap: int, symbol: str) -> Iterable[Arc]:
    """Treat a harm verb as a threat only after an intent word: "will kill", but not "to kill time".

    The weight decays with each unrelated word in between, as in "will find you and kill you".
    """
    if symbol == HARM:
        return [(OTHER, 1.0, _MAX_INTENT_DISTANCE)] + [
            (THREAT, 1.5 * 0.9**gap, _MAX_INTENT_DISTANCE)
        ] * (gap < _MAX_INTENT_DISTANCE)
    if symbol == INTENT:
        return [(symbol, 1.0, 0)]
    return [
        (
            symbol,
            1.0,
            min(gap + (symbol not in (LINK, NEGATION, TARGET)), _MAX_INTENT_DISTANCE),
        )
    ]


def _insult_arcs(state: tuple[bool, int], symbol: str) -> Iterable[Arc]:
    """Require exactly one head word. Each of up to three additional abusive words adds the head's weight again."""
    has_head, abuse_count = state
    if symbol in _HEAD_SYMBOLS:
        return [] if has_head else [(symbol, 1.0, (True, abuse_count))]
    if symbol == ABUSE and abuse_count < 3:
        return [
            (LINK, (abuse_count + 2) / (abuse_count + 1), (has_head, abuse_count + 1))
        ]
    return [(LINK if symbol == ABUSE else symbol, 1.0, state)]


def _target_arcs(state: str, symbol: str) -> Iterable[Arc]:
    """Double the weight for a target next to the head ("you are an idiot", "kill you"); down-weight untargeted threats."""
    if symbol in (LINK, NEGATION) or state == "done":
        return [(symbol, 1.0, state)]
    if (state == TARGET and symbol in _HEAD_SYMBOLS) or (
        state in _HEAD_SYMBOLS and symbol == TARGET
    ):
        return [(symbol, 2.0, "done")]
    if state in _HEAD_SYMBOLS:
        return [(symbol, _untargeted_weight(state), "done")]
    return [(symbol, 1.0, symbol if symbol in (TARGET, *_HEAD_SYMBOLS) else "start")]


def _untargeted_weight(state: str) -> float:
    return 0.1 if state == THREAT else 1.0


def _negation_arcs(state: tuple[bool, bool, bool], symbol: str) -> Iterable[Arc]:
    """Down-weight negated heads. Negation spans linking words ("not an idiot"), or the whole scope of a negated intent."""
    negated, after_intent, intent_negated = state
    weight = (
        0.1
        if (negated and symbol in _HEAD_SYMBOLS)
        or (intent_negated and symbol == THREAT)
        else 1.0
    )
    intent_negated = (
        negated
        if symbol == INTENT
        else intent_negated or (after_intent and symbol == NEGATION)
    )
    negated = symbol == NEGATION or (negated and symbol in (LINK, INTENT))
    return [
        (
            symbol,
            weight,
            (
                negated,
                symbol == INTENT or (after_intent and symbol == LINK),
                intent_negated,
            ),
        )
    ]


def _reported_speech_arcs(state: tuple[bool, bool, int], symbol: str) -> Iterable[Arc]:
    """Down-weight attacks inside quotes or after a reporting verb, unless the verb's subject is the speaker.

    "I told you" and "I just told you" are the speaker's own words. "I was told" is reported speech.
    """
    reported, quoted, speaker_window = state
    weight = 0.2 if (reported or quoted) and symbol in _HEAD_SYMBOLS else 1.0
    reported = reported or (symbol == REPORT and not speaker_window)
    speaker_window = (
        0
        if reported
        else {SPEAKER: 2, OTHER: max(speaker_window - 1, 0)}.get(symbol, 0)
    )
    return [(symbol, weight, (reported, quoted != (symbol == QUOTE), speaker_window))]


CASCADE = [
    Transducer.build(_ALPHABET, _MAX_INTENT_DISTANCE, _threat_arcs),
    Transducer.build(
        _ALPHABET, (False, 0), _insult_arcs, final=lambda state: float(state[0])
    ),
    Transducer.build(_ALPHABET, "start", _target_arcs, final=_untargeted_weight),
    Transducer.build(_ALPHABET, (False, False, False), _negation_arcs),
    Transducer.build(_ALPHABET, (False, False, 0), _reported_speech_arcs),
]
_COMPOSED_TRANSDUCER = reduce(Transducer.then, CASCADE)


class ClauseMatch(NamedTuple):
    """A matched clause: its zero-based offset and length in code points, and the weight of its best path."""

    start: int
    length: int
    weight: float


def fold_case(text: str) -> str:
    """Lowercase the text and normalise apostrophes for lexicon lookup."""
    return text.lower().replace("’", "'")


def get_lookup_terms(word: str) -> list[str]:
    """Return the lexicon keys that can match a word: the word itself and its wildcard stems."""
    return [
        word,
        *(
            word[:length] + STEM_WILDCARD
            for length in STEM_LENGTHS
            if length <= len(word)
        ),
    ]


class AttackGrammar:
    """The composed grammar with an insult lexicon that maps words, or stems ending in ``*``, to weights up to 1."""

    def __init__(self, insults: Mapping[str, float] | None = None):
        self.insults = dict.fromkeys(_SEED_INSULTS, 1.0) | dict(insults or {})
        self._heads = ahocorasick.Automaton()
        for term in [*self.insults, *_CUE_WORDS[HARM].split()]:
            self._heads.add_word(term.removesuffix(STEM_WILDCARD), None)
        self._heads.make_automaton()

    def readings(self, word: str) -> list[tuple[str, float]]:
        """Return a word's candidate classes and weights. An insult is either the head or additional abuse."""
        if word in _CUE_SYMBOL_BY_WORD:
            return [(_CUE_SYMBOL_BY_WORD[word], 1.0)]
        weight = max(self.insults.get(term, 0.0) for term in get_lookup_terms(word))
        return [(INSULT, weight), (ABUSE, 1.0)] if weight else [(OTHER, 1.0)]

    def matched_clauses(self, text: str) -> Iterator[ClauseMatch]:
        """Yield every clause in the text that contains an attack."""
        if not self._may_match(fold_case(text)):
            return
        quote_offsets = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in (quotation.start(), quotation.end() - 1)
        ]
        for clause in _CLAUSE.finditer(text):
            if self._may_match(clause_text := fold_case(clause[0])):
                quote_prefix = '"' * (bisect_left(quote_offsets, clause.start()) % 2)
                if weight := _COMPOSED_TRANSDUCER.best_weight(
                    map(self.readings, _TOKEN.findall(quote_prefix + clause_text))
                ):
                    yield ClauseMatch(clause.start(), len(clause[0]), weight)

    def _may_match(self, text: str) -> bool:
        """Prefilter with a single Aho-Corasick pass, since text without a head word cannot match."""
        return any(self._heads.iter(text))
