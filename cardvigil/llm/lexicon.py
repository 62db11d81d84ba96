"""Weighted lexicon matching in a single pass over the text, robust to obfuscated spellings."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import ahocorasick

# Cyrillic, Greek and other homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβЬь",
    "c": "Ссϲ",
    "d": "ԁđ",
    "e": "ЕеΕεЄє",
    "g": "ɡ",
    "h": "НнΗһ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "łӏ",
    "m": "МмΜ",
    "n": "Νηп",
    "o": "ОоΟοøօ",
    "p": "РрΡρ",
    "q": "ԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υμս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Leetspeak digits. A 1 can mean i or l, so both letters normalize to i.
_LEET_DIGITS = str.maketrans("01345789l", "oieastbgi")
# Leetspeak symbols. Unlike digits, these are just as often ordinary punctuation.
_LEET_SYMBOLS = {"@": "a", "$": "s", "€": "e", "!": "i", "|": "l", "+": "t"}
_SYMBOL_IN_WORD = re.compile(r"[@$€!|+](?:(?=\w)|(?<=[\w$][@$€])|(?<=\$)(?=\$))")
_PLAIN_NUMBER = re.compile(r"[0-9](?<!\w.)[0-9]*+(?!\w)")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule

    def __missing__(self, code_point: int) -> str:
        self[code_point] = (
            self._rule(chr(code_point))
            .translate(_HOMOGLYPH_TO_LATIN)
            .translate(_LEET_DIGITS)
        )
        return self[code_point]


def _normalize_char(char: str) -> str:
    normalized = (
        unicodedata.normalize("NFKC", char.translate(_HOMOGLYPH_TO_LATIN))
        .translate(_HOMOGLYPH_TO_LATIN)
        .casefold()
    )
    visible_chars = (
        c for c in normalized if unicodedata.category(c) not in ("Mn", "Mc", "Me", "Cf")
    )
    return "".join(c if c.isalnum() else " " for c in visible_chars)


_NORMALIZATION_TABLE = _LazyTranslationTable(_normalize_char)
_STRIP_ACCENTS_TABLE = _LazyTranslationTable(
    lambda char: unicodedata.normalize("NFD", char)[0]
)


def normalize_text(text: str) -> str:
    """Case-fold the text, drop invisible characters, and map homoglyphs and leetspeak digits to Latin letters.

    Words are separated and surrounded by single spaces. Standalone numbers are not leetspeak and become ``n``.
    """
    composed = _PLAIN_NUMBER.sub("n", unicodedata.normalize("NFC", text))
    return " ".join(["", *composed.translate(_NORMALIZATION_TABLE).split(), ""])


def _entry_to_pattern(entry: str) -> str:
    return (
        normalize_text(entry[:-1]).rstrip()
        if entry.endswith("*")
        else normalize_text(entry)
    )


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights`` plus ``exceptions``, an allowlist of phrases within which terms are ignored.

    Entries match whole words, or word prefixes if they end in ``*``. Unaccented entries are
    accent-insensitive, while accented entries match only that spelling.

    A text's density is its total match weight per word, with ``padding_words`` added to the word count
    to smooth the scores of very short texts. The score is density / (density + ``threshold``).
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.002
    padding_words: int = 20

    def __post_init__(self) -> None:
        if self.threshold <= 0 or any(weight < 0 for weight in self.weights.values()):
            raise ValueError("the threshold must be positive and no weight negative")

    def __getstate__(self) -> dict:
        return asdict(self)

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False, indent=1)

    @classmethod
    def from_json(cls, text: str) -> Lexicon:
        fields = json.loads(text)
        return cls(**fields | {"exceptions": tuple(fields.get("exceptions", ()))})

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton that maps each accent-stripped pattern to the entries that share it."""
        terms = [
            (term, term)
            for term in sorted(self.weights, key=self.weights.get, reverse=True)
        ]
        entries_by_pattern = defaultdict(list)
        automaton = ahocorasick.Automaton()
        for entry, term in [*((phrase, None) for phrase in self.exceptions), *terms]:
            if (pattern := _entry_to_pattern(entry)).strip():
                unaccented = pattern.translate(_STRIP_ACCENTS_TABLE)
                entries_by_pattern[unaccented].append(
                    (len(unaccented), "" if unaccented == pattern else pattern, term)
                )
        for unaccented, entries in entries_by_pattern.items():
            automaton.add_word(unaccented, entries)
        automaton.make_automaton()
        return automaton

    def occurrences(
        self, normalized_text: str
    ) -> Iterator[tuple[int, int, str | None]]:
        """Yield ``(start, stop, term)`` for every occurrence of an entry. ``term`` is None for exceptions."""
        if len(self._automaton):
            for end_index, entries in self._automaton.iter(
                normalized_text.translate(_STRIP_ACCENTS_TABLE)
            ):
                for length, accented, term in entries:
                    if normalized_text.startswith(accented, end_index + 1 - length):
                        yield end_index + 1 - length, end_index + 1, term

    def matches(self, normalized_text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(position, term)`` for each occurrence not contained in an exception or a longer term."""
        max_stop = 0
        for start, stop, term in sorted(
            self.occurrences(normalized_text), key=lambda match: (match[0], -match[1])
        ):
            if stop > max_stop:
                max_stop = stop
                if term is not None:
                    yield start + 1, term

    def measure(self, text: str) -> tuple[float, int, Counter]:
        """Return the text's density, word count and per-term match counts.

        Symbols inside words are tried both as punctuation and as letters, keeping the higher count for each term.
        """
        normalized_text = normalize_text(text)
        term_counts = Counter(term for _, term in self.matches(normalized_text))
        if any(symbol in text for symbol in _LEET_SYMBOLS):
            decoded_text = _SYMBOL_IN_WORD.sub(
                lambda match: _LEET_SYMBOLS[match[0]], text
            )
            term_counts |= Counter(
                term for _, term in self.matches(normalize_text(decoded_text))
            )
        word_count = normalized_text.count(" ") - 1
        total_weight = sum(
            self.weights[term] * count for term, count in term_counts.items()
        )
        return (
            total_weight / max(word_count + self.padding_words, 1),
            word_count,
            term_counts,
        )
