"""String trimming and strict conversions between strings and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITESPACE = " \t\n\x0b\f\r"

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"
# No double has a significant digit beyond this decimal place.
_DOUBLE_DECIMALS = 340


def trim_whitespace(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text and return null if the result is empty."""
    return empty_to_null(trim_whitespace(text))


def digits(text: ColumnOrName) -> Column:
    """Keep only the digits 0-9; return null if there are none."""
    return empty_to_null(F.regexp_replace(text, "[^0-9]+", ""))


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return F.regexp_substr(text, F.lit(rf"\A(?:{pattern})\z"))


def integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer; return null for anything else, including '1.0' and overflows."""
    return full_match_or_null(text, _INTEGER_PATTERN).try_cast(data_type)


def parse_finite_double(text: ColumnOrName) -> Column:
    """Parse a double. Unlike a cast, this returns null for 'NaN', 'Infinity', '1d' and hex."""
    number = full_match_or_null(text, _NUMBER_PATTERN).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse the trimmed text as a decimal. Unlike a cast, this accepts only ASCII digits."""
    return full_match_or_null(trim_whitespace(text), _NUMBER_PATTERN).try_cast(
        data_type
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a double in its shortest form, without exponent or negative zero: 99, 6.5, 0.0001."""
    pattern = F.lit("0." + "#" * _DOUBLE_DECIMALS)
    return F.call_function("format_number", number + 0.0, pattern)


def fill_template(template: Column, **values: ColumnOrName) -> Column:
    """Substitute each ``{name}`` placeholder in the template, one name at a time."""
    for name, value in values.items():
        template = F.replace(template, F.lit(f"{{{name}}}"), value)
    return template


def format_yes_no(flag: Column) -> Column:
    return F.when(flag, "Y").otherwise("N")
