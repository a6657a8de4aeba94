"""Fuzzy-match lexicon terms in text and weight each match by its context."""

import re
from bisect import bisect_right
from collections.abc import Mapping

from jobmart.llm.fuzzy_lexicon import FuzzyLexicon

# Common insults in English, Spanish, French and German, for use before any labels exist.
SEED_TERMS = (
    """asshole bastard cretin dimwit dumbass idiot imbecile jerk moron scumbag stupid
estúpido gilipollas idiota imbécil pendejo abruti connard crétin salaud arschloch dummkopf
vollidiot""".split()
)

# Context words indicating that a term is only mentioned, is negated, or is directed at the reader.
MENTION_CUES = frozenset(
    """called calling insult quote quoted said says slur term word wrote dijo insulto llamó palabra
    insulte mot traité beleidigung nannte sagte wort""".split()
)
NEGATION_CUES = frozenset(
    "never nobody not jamás nunca jamais kein keine niemals".split()
)
ADDRESS_CUES = frozenset(
    "you your yourself eres tú usted toi tu vous bist dich".split()
)

CONTEXT_WORDS, NEGATION_WORDS = 5, 2
# Multipliers applied to the weight of a match.
QUOTED = 0.25
MENTIONED = 0.4
NEGATED = 0.3
ADDRESSED = 1.5
PER_EDIT = 0.7
# The maximum edit distance increases by one at each of these term lengths.
EDIT_LENGTH_THRESHOLDS = (5, 10)
MAX_CACHED_WORDS = 500_000

WORD_PATTERN = re.compile(r"\w+(?:[*@$!]\w+)*")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|„[^„“\n]*“|“[^“”\n]*”|«[^«»\n]*»|^>.*', re.MULTILINE
)
# Maps leetspeak digits and symbols to letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")


def plain_form(word: str) -> str:
    """Lowercase a word, decode leetspeak and collapse runs of three or more identical characters."""
    word = word.lower()
    if not (word.isalpha() or word.isdigit()):
        word = word.translate(_LEETSPEAK_TABLE)
    return (
        _REPEATED_CHAR_PATTERN.sub(r"\1", word)
        if _REPEATED_CHAR_PATTERN.search(word)
        else word
    )


def build_fuzzy_lexicon(weights: Mapping[str, float]) -> FuzzyLexicon:
    """Build the automaton for a lexicon. Zero-weight terms are allowlisted and only match exactly."""
    max_edits = {
        term: bisect_right(EDIT_LENGTH_THRESHOLDS, len(term)) for term in weights
    }
    return FuzzyLexicon(
        {term: max_edits[term] if weights[term] else 0 for term in weights}
    )


class TermFinder:
    """Finds the terms of a weighted lexicon, running the automaton once per distinct word."""

    def __init__(self, weights: Mapping[str, float]):
        self._weights = weights
        self._lexicon = build_fuzzy_lexicon(weights)
        self._seen: set[str] = set()
        self._matches: dict[str, tuple[int, str]] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self._seen) > MAX_CACHED_WORDS:
            self._seen, self._matches = set(), {}
        for word in words - self._seen:
            self._seen.add(word)
            match = self._lexicon.nearest(plain_form(word))
            if match and self._weights[match[1]]:
                self._matches[word] = match

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and a ``(term, start, end, edits, weight)`` tuple per match."""
        words = WORD_PATTERN.findall(text)
        distinct_words = set(words)
        self._learn(distinct_words)
        if self._matches.keys().isdisjoint(distinct_words):
            return len(words), []

        quote_offsets = [
            pos
            for quotation in _QUOTATION_PATTERN.finditer(text)
            for pos in quotation.span()
        ]
        hits = []
        for index, match in enumerate(WORD_PATTERN.finditer(text)):
            if words[index] in self._matches:
                edits, term = self._matches[words[index]]
                is_quoted = bisect_right(quote_offsets, match.start()) % 2
                weight = (
                    self._weights[term]
                    * PER_EDIT**edits
                    * _context_weight(words, index, is_quoted)
                )
                hits.append((term, *match.span(), edits, weight))
        return len(words), hits


def _context_weight(words: list[str], index: int, is_quoted: bool) -> float:
    """Return the context multiplier for the word at ``index``.

    It is below 1 if the word is quoted, mentioned or negated. Otherwise it is 1, or higher if the
    word is directed at the reader.
    """
    preceding = [word.lower() for word in words[max(index - CONTEXT_WORDS, 0) : index]]
    context = preceding + [
        word.lower() for word in words[index + 1 : index + 1 + CONTEXT_WORDS]
    ]
    multiplier = QUOTED if is_quoted else 1.0
    if not MENTION_CUES.isdisjoint(context):
        multiplier *= MENTIONED
    if not NEGATION_CUES.isdisjoint(preceding[-NEGATION_WORDS:]):
        multiplier *= NEGATED
    return (
        ADDRESSED
        if multiplier == 1 and not ADDRESS_CUES.isdisjoint(context)
        else multiplier
    )
