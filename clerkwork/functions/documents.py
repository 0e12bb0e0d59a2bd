"""Strict parsing of downloaded JSON and hand-edited CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.text import ColumnOrName, trim_whitespace

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CSV_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'
# Captures a quoted segment, plus the next quote if another segment follows (an escaped quote).
_CSV_QUOTED = r'"([^"]*+)"?(?=("?))'


def is_http_success(status: Column) -> Column:
    """Check for a 2xx status. A null status (timeout) counts as a failure."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def parse_json_strict(text: ColumnOrName, schema: str) -> Column:
    """Parse text that is exactly one JSON value of the schema's type; return null otherwise.

    ``from_json`` alone ignores trailing content and turns a truncated object into a struct of
    nulls. The text is therefore wrapped in an object ending in a sentinel field, which the
    parser only reaches if the text is complete. The single-element array check rejects text
    that would inject extra members into the wrapper object.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.when(
        is_single_value, F.concat(F.lit('{"value":'), text, F.lit(',"whole":true}'))
    )
    parsed = F.from_json(
        wrapped, f"value {schema}, whole boolean", _STRICT_JSON_OPTIONS
    )
    # Passing the struct through a lambda keeps the optimizer from parsing once per field.
    return F.get(F.filter(F.array(parsed), lambda result: result["whole"]), 0)["value"]


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a line into trimmed fields on commas outside double quotes.

    Quoting may start anywhere in a field. Inside quotes, a doubled quote is an escaped quote.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        fields,
        lambda field: trim_whitespace(F.regexp_replace(field, _CSV_QUOTED, "$1$2")),
    )


def is_blank_or_comment(line: Column) -> Column:
    return line.rlike(r"\A\s*+(?:[#;]|\z)")
