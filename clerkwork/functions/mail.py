"""Extract email addresses from free-text contact fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.text import (
    ColumnOrName,
    empty_to_null,
    null_to_empty,
    trim_whitespace,
)

ADDRESS_SEPARATORS = "[;, \t\r\n]+"


def extract_addresses(text: ColumnOrName) -> Column:
    """Return the tokens that contain an @, in order. Null input gives an empty array."""
    tokens = F.split(null_to_empty(text), ADDRESS_SEPARATORS)
    return F.filter(tokens, lambda token: token.contains("@"))


def distinct_ignoring_case(texts: Column) -> Column:
    """Deduplicate an array case-insensitively, keeping first occurrences in order."""

    def keep_first_per_key(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.key.eqNullSafe(F.get(entries, i - 1).key)
        )

    def add_sort_key(text: Column, index: Column) -> Column:
        indexed_text = F.struct(index.alias("at"), text.alias("text"))
        return F.struct(F.upper(text).alias("key"), indexed_text.alias("placed"))

    # Wrap the sorted list in an array so it is evaluated once rather than once per element.
    deduplicated = F.flatten(
        F.transform(
            F.array(F.sort_array(F.transform(texts, add_sort_key))), keep_first_per_key
        )
    )
    return F.sort_array(deduplicated["placed"])["text"]


def concat_contact_values(contacts: ColumnOrName, comm_name: str) -> Column:
    """Sort, trim and semicolon-join the non-blank values of contacts matching ``comm_name``."""
    matching = F.filter(contacts, lambda contact: contact["comm_name"] == comm_name)
    values = F.transform(
        F.sort_array(matching["comm_value"]), lambda value: trim_whitespace(value)
    )
    return empty_to_null(F.array_join(F.array_remove(values, ""), ";"))
