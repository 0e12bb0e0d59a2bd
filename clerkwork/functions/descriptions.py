"""Detect and clean unwanted whitespace and invisible characters in short strings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.text import empty_to_null, trim_whitespace

# Unwanted characters, by category. Cleaning does not remove page breaks.
LINE_CONTROLS = {"\t": "TAB", "\n": "LF", "\r": "CR"}
PAGE_BREAKS = "\x0b\f"
NO_BREAK_SPACES = "\u00a0\u2007\u202f"
ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"

_LINE_CONTROL_CHARS = "".join(LINE_CONTROLS)
CONTROL_CHARS = _LINE_CONTROL_CHARS + PAGE_BREAKS


def contains_any(text: Column, characters: str) -> Column:
    """Check for any of the characters, using substring searches (much faster than one regex)."""
    return reduce(operator.or_, map(text.contains, characters))


def has_edge_whitespace(text: Column) -> Column:
    return trim_whitespace(text) != text


def needs_cleaning(text: Column) -> Column:
    """Check for leading or trailing spaces and invisible characters.

    Cleaning also handles repeated spaces and quotes, but those alone do not flag a value.
    """
    has_invisible_chars = contains_any(
        text, CONTROL_CHARS + NO_BREAK_SPACES + ZERO_WIDTH
    )
    return text.startswith(" ") | text.endswith(" ") | has_invisible_chars


def cleaned(text: Column) -> Column:
    """Remove quotes and zero-width characters, collapse whitespace and trim; null if empty."""
    stripped = F.regexp_replace(text, f'["{ZERO_WIDTH}]+', "")
    return empty_to_null(
        F.trim(
            F.regexp_replace(
                stripped, f"[ {_LINE_CONTROL_CHARS}{NO_BREAK_SPACES}]+", " "
            )
        )
    )


def mark_control_chars(text: Column) -> Column:
    for character, name in LINE_CONTROLS.items():
        text = F.replace(text, F.lit(character), F.lit(f"⟦{name}⟧"))
    return text


def mark_whitespace(text: Column) -> Column:
    """Replace leading/trailing whitespace, no-break spaces and zero-width chars with markers."""
    text = F.regexp_replace(text, r"\A\s++|(?<!\s)\s++\z", "⟦TRIM⟧")
    for characters, marker in {
        _LINE_CONTROL_CHARS: " ",
        NO_BREAK_SPACES: "⟦NBSP⟧",
        ZERO_WIDTH: "⟦ZW⟧",
    }.items():
        text = F.regexp_replace(text, f"[{characters}]", marker)
    return text
