"""Weighted lexicons and Aho-Corasick term matching on text normalized to undo homoglyph and leetspeak obfuscation."""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import ahocorasick
import numpy as np

# Maps each Latin letter to the Cyrillic and Greek letters and the digits used as its lookalikes. The digit 1 can stand
# for either i or l, so both normalize to the same letter.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһΗ",
    "i": "lіӏιı1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "оο0",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
}

# Symbols that can be either punctuation or a leetspeak substitute for a letter.
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "i"}
_LEET_TRANSLATION = str.maketrans(_LEET_SYMBOLS)

_SPACE, _INVISIBLE = 0x20, 0

# The start offset, end offset and term indices of a match.
Span = tuple[int, int, list[int]]


@dataclass(frozen=True)
class Lexicon:
    """A set of weighted terms. A term is a word or phrase; a trailing ``*`` makes it a prefix match.

    A text's log-odds are ``bias`` plus the weights of all its matches, divided by ``1 + words / pivot_words``. Matches
    contained in one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0
    pivot_words: int = 100


class TextNormalizer:
    """Normalizes text to lowercase words without accents or homoglyphs, with a single space on each side of a word."""

    def __init__(self):
        homoglyph_to_latin = {
            homoglyph: letter
            for letter, homoglyphs in _HOMOGLYPHS.items()
            for homoglyph in homoglyphs
        }

        def normalize_char(char: str) -> int:
            base_chars = [
                part
                for part in unicodedata.normalize("NFKD", char)
                if not unicodedata.combining(part)
            ]
            if len(base_chars) == 1 and char not in homoglyph_to_latin:
                char = base_chars[0]
            if char.isalnum():
                lower = char.lower()[0]
                return ord(
                    homoglyph_to_latin.get(char) or homoglyph_to_latin.get(lower, lower)
                )
            if char in _LEET_SYMBOLS:
                return ord(char)
            return (
                _INVISIBLE
                if unicodedata.category(char) in ("Mn", "Mc", "Me", "Cf")
                else _SPACE
            )

        # Only the first two Unicode planes contain characters that need normalizing.
        self._with_signs = np.array(
            [normalize_char(chr(code_point)) for code_point in range(0x20000)], "<u4"
        )
        self._without_signs = np.where(
            np.isin(self._with_signs, list(map(ord, _LEET_SYMBOLS))),
            _SPACE,
            self._with_signs,
        )

    def __call__(self, text: str, keep_signs: bool = False) -> str:
        table = self._with_signs if keep_signs else self._without_signs
        code_points = np.frombuffer(
            unicodedata.normalize("NFC", f" {text} ").encode("utf-32-le"), "<u4"
        )
        normalized = np.where(
            code_points < len(table), table.take(code_points, mode="clip"), code_points
        )
        if not normalized.all():
            normalized = normalized[normalized != _INVISIBLE]
        is_space = normalized == _SPACE
        return " " + normalized[1:][~(is_space[1:] & is_space[:-1])].tobytes().decode(
            "utf-32-le"
        )

    def pattern(self, term: str) -> str:
        """Return the search pattern that matches a term in normalized text."""
        return self(term).rstrip() if term.endswith("*") else self(term)


@cache
def folding() -> TextNormalizer:
    """Return the cached normalizer, whose lookup tables are built once and serialized with the tasks."""
    return TextNormalizer()


def _build_automaton(patterns: Iterable[tuple[str, tuple]]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each pattern to the list of all values given for it."""
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns:
        automaton.add_word(pattern, [*automaton.get(pattern, []), value])
    automaton.make_automaton()
    return automaton


def _filter_exception_spans(spans: list[Span]) -> list[Span]:
    """Return the term spans not contained in any exception span. Exception spans have no term indices."""
    exception_spans = sorted(
        (start, end) for start, end, term_ids in spans if not term_ids
    )
    starts = [start for start, _ in exception_spans]
    max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
    return [span for span in spans if span[1] > max_ends[bisect_right(starts, span[0])]]


class LexiconMatcher:
    """Finds all terms in a single pass over a text, regardless of the number of terms.

    Text that contains leetspeak symbols is scanned twice: first treating them all as punctuation, then for matches in
    which some stand for letters. A symbol adjacent to such a match still counts as a word boundary.
    """

    def __init__(
        self, terms: Sequence[str], exceptions: Sequence[str], fold: TextNormalizer
    ):
        term_ids_by_pattern: dict[str, list[int]] = {}
        for term_id, term in enumerate(terms):
            term_ids_by_pattern.setdefault(fold.pattern(term), []).append(term_id)
        term_ids_by_pattern |= {fold.pattern(phrase): [] for phrase in exceptions}
        entries = [entry for entry in term_ids_by_pattern.items() if entry[0].strip()]
        self._fold = fold
        self._words = _build_automaton((entry[0], entry) for entry in entries)
        self._anywhere = _build_automaton(
            (entry[0].strip(), entry) for entry in entries
        )

    def find(self, text: str) -> tuple[list[int], int]:
        """Return the term index of every match outside the exceptions, and the text's word count."""
        normalized = self._fold(text)
        spans = self._plain_spans(normalized)
        if not text.isascii() or any(symbol in text for symbol in _LEET_SYMBOLS):
            spans += self._disguised_spans(self._fold(text, keep_signs=True))
        return [
            term_id for *_, term_ids in spans for term_id in term_ids
        ], normalized.count(" ") - 1

    def phrases(self, text: str) -> set[str]:
        """Return the normalized phrases formed by each match with its preceding word, and with its following word."""
        normalized, phrases = self._fold(text), set()
        for start, end, _ in self._plain_spans(normalized):
            end = normalized.index(" ", end - 1)
            if start:
                phrases.add(normalized[normalized.rindex(" ", 0, start) + 1 : end])
            if end + 1 < len(normalized):
                phrases.add(normalized[start + 1 : normalized.index(" ", end + 1)])
        return phrases

    def _plain_spans(self, normalized: str) -> list[Span]:
        matches = self._words.iter(normalized) if len(self._words) else ()
        return _filter_exception_spans(
            [
                (last + 1 - len(pattern), last + 1, term_ids)
                for last, [(pattern, term_ids)] in matches
            ]
        )

    def _disguised_spans(self, leet_text: str) -> list[Span]:
        if not len(self._anywhere) or not any(
            symbol in leet_text for symbol in _LEET_SYMBOLS
        ):
            return []
        decoded = leet_text.translate(_LEET_TRANSLATION)
        spans = []
        delimiters = {" ", *_LEET_SYMBOLS}
        for last, entries in self._anywhere.iter(decoded):
            for pattern, term_ids in entries:
                start = last + 1 - len(pattern.strip())
                if leet_text[start - 1] in delimiters and (
                    leet_text[last + 1] in delimiters or not pattern.endswith(" ")
                ):
                    spans.append((start, last + 1, term_ids))
        # Skip matches with no symbol (already found by the first scan) or no letter (only punctuation).
        span_chars = (
            (span, set(leet_text[span[0] : span[1]]))
            for span in _filter_exception_spans(spans)
        )
        return [
            span
            for span, chars in span_chars
            if chars & _LEET_SYMBOLS.keys() and chars - delimiters
        ]
