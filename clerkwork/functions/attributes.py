"""Parse and encode ERP attribute strings, where each field is name, U+001F, value, U+001E."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.text import ColumnOrName, null_to_empty

NAME_TERMINATOR = "\x1f"
FIELD_TERMINATOR = "\x1e"


def attribute_value_sql(name_sql: str) -> str:
    """Build SQL that extracts a field from ``attr``. The name is a SQL expression and may vary by row."""
    prefix_sql = f"'{FIELD_TERMINATOR}' || {name_sql} || '{NAME_TERMINATOR}'"
    # Prepend an empty field with this name so the search for the last occurrence always matches.
    remainder_sql = f"substring_index({prefix_sql} || '{FIELD_TERMINATOR}' || attr, {prefix_sql}, -1)"
    return f"nullif(substring_index({remainder_sql}, '{FIELD_TERMINATOR}', 1), '')"


def attribute(name: str) -> Column:
    """Extract a field's value from ``attr``. As in the ERP, missing and empty fields are both null."""
    return F.expr(attribute_value_sql(repr(name)))


def encode_attributes(fields: Mapping[str, ColumnOrName]) -> Column:
    """Encode the fields in order. Nulls are written as empty strings, which clears the field."""
    parts = []
    for name, value in fields.items():
        parts += [
            F.lit(name + NAME_TERMINATOR),
            null_to_empty(value),
            F.lit(FIELD_TERMINATOR),
        ]
    return F.concat(*parts)
