"""A weighted toxicity lexicon, matched against normalized text with an Aho-Corasick automaton."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick

# Common English insults and threats. Terms with fewer benign uses have higher weights.
# A trailing * makes the term a prefix match.
ENGLISH_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "clown": 0.4,
    "cretin*": 1.0,
    "disgusting": 0.4,
    "dumb": 0.5,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "go to hell": 1.0,
    "hate you": 0.8,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.5,
    "kill yourself": 2.0,
    "loser*": 0.7,
    "moron*": 1.0,
    "pathetic": 0.6,
    "scum*": 0.9,
    "shit*": 0.7,
    "shut up": 0.6,
    "stupid": 0.7,
    "trash": 0.4,
    "worthless": 0.6,
}
# Allowlist of benign phrases that contain a lexicon term.
ENGLISH_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "shitake",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can*",
)

# Map Cyrillic and Greek homoglyphs to their Latin lookalikes.
_HOMOGLYPHS = str.maketrans(
    "АВЕІЈКМНОРСЅТУХаеіјкорсѕухԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυı",
    "abeijkmhopcstyxaeijkopcsyxdhabezhikmnoptyxaikvoptui",
)
# Map leetspeak digits and symbols to letters. "1" can mean "i" or "l", so "l" also maps to "i".
_LEET_SUBSTITUTIONS = dict(zip(b"0134578@$l", b"oieastbasi"))
_ASCII_FOLD = bytes(
    _LEET_SUBSTITUTIONS.get(
        byte, byte if byte > 127 or chr(byte) in string.ascii_lowercase + "269" else 32
    )
    for byte in bytes(range(256)).lower()
)
# Non-ASCII characters, except lowercase Latin-1 letters, which are already normalized.
_UNUSUAL_CHAR_PATTERN = re.compile("[^\x00-\x7f\xdf-\xf6\xf8-\xff]")


def fold(text: bytes) -> str:
    """Normalize text to plain lowercase words, with one space before, between and after them."""
    if not text.isascii():
        nfkc_text = unicodedata.normalize("NFKC", text.decode(errors="replace"))
        text = _UNUSUAL_CHAR_PATTERN.sub(
            lambda match: _fold_character(match[0]), nfkc_text
        ).encode()
    return b" ".join([b"", *text.translate(_ASCII_FOLD).split(), b""]).decode()


@lru_cache(maxsize=65_536)
def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    return character.translate(_HOMOGLYPHS).lower() if category[0] in "LMN" else " "


def word_count(folded_text: str) -> int:
    return folded_text.count(" ") - 1


@dataclass(frozen=True)
class Lexicon:
    """A text is toxic if its total match weight reaches ``threshold * n_words ** length_power``."""

    weights: Mapping[str, float] = field(default_factory=ENGLISH_TERMS.copy)
    exceptions: Sequence[str] = ENGLISH_EXCEPTIONS
    threshold: float = 0.15
    length_power: float = 0.5

    def weight_needed(self, n_words: int) -> float:
        return self.threshold * max(n_words, 1) ** self.length_power

    def score(self, terms: Sequence[str], n_words: int) -> float:
        """Return a toxicity score from 0 to 1, where 0.5 corresponds to the threshold."""
        total_weight = sum(self.weights[term] for term in terms)
        return total_weight / (total_weight + self.weight_needed(n_words))


class LexiconMatcher:
    """Finds all of a lexicon's terms in one pass over a text."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *terms_by_weight,
            *dict.fromkeys(lexicon.exceptions).items(),
        ]:
            pattern = fold(term.encode())
            pattern = pattern.rstrip() if term.endswith("*") else pattern
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern) - 1, term, weight))
        self._automaton.make_automaton()

    def terms(self, folded_text: str) -> list[str]:
        """Return the highest-weighted term starting at each word outside the exception phrases."""
        best_by_start = {}
        for start, term, weight in self.matches(folded_text):
            best_by_start[start] = max(
                (weight, term), best_by_start.get(start, (0, ""))
            )
        return [term for _, term in best_by_start.values()]

    def matches(self, folded_text: str) -> list[tuple[int, str, float]]:
        """Return (start, term, weight) for every match outside the exception phrases."""
        candidates, excluded_positions = [], set()
        for end, (span, term, weight) in (
            self._automaton.iter(folded_text) if self._automaton else ()
        ):
            if weight is None:
                excluded_positions.update(range(end - span, end))
            else:
                candidates.append((end - span, term, weight))
        return [match for match in candidates if match[0] not in excluded_positions]
