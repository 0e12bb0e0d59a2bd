"""Check-digit validation for tax numbers, expressed as SQL predicates on a BIGINT.

Each function takes a SQL expression for the number and returns SQL that uses only integer
arithmetic, which Spark compiles into the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

# Published digit weights for each country, from left to right.
POLISH_WEIGHTS = (6, 5, 7, 2, 3, 4, 5, 6, 7)
BRITISH_WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 1)
DANISH_WEIGHTS = (2, 7, 6, 5, 4, 3, 2, 1)
FINNISH_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1)
DUTCH_WEIGHTS = (9, 8, 7, 6, 5, 4, 3, 2, -1)


def _digit_exprs(number: str, length: int) -> list[str]:
    return [f"({number} div {10**place} % 10)" for place in reversed(range(length))]


def weighted_sum_sql(number: str, weights: Sequence[int]) -> str:
    terms = zip(weights, _digit_exprs(number, len(weights)))
    return "(" + " + ".join(f"{weight} * {digit}" for weight, digit in terms) + ")"


def _luhn_sum_sql(number: str, length: int, first_doubled: int) -> str:
    """Build SQL for the Luhn sum, doubling every second digit from ``first_doubled`` (1 or 2)."""
    terms = _digit_exprs(number, length)
    for index in range(first_doubled - 1, length, 2):
        terms[index] = f"2 * {terms[index]} % 10 + {terms[index]} div 5"
    return "(" + " + ".join(terms) + ")"


def polish(number: str) -> str:
    return (
        f"{weighted_sum_sql(f'({number} div 10)', POLISH_WEIGHTS)} % 11 = {number} % 10"
    )


def british(number: str) -> str:
    """Check that the weighted sum is a multiple of 97, after adding 55 for newer numbers."""
    return f"{weighted_sum_sql(number, BRITISH_WEIGHTS)} % 97 IN (0, 97 - 55)"


def danish(number: str) -> str:
    return f"{weighted_sum_sql(number, DANISH_WEIGHTS)} % 11 = 0"


def finnish(number: str) -> str:
    return f"{weighted_sum_sql(number, FINNISH_WEIGHTS)} % 11 = 0"


def dutch(number: str) -> str:
    return f"{weighted_sum_sql(number, DUTCH_WEIGHTS)} % 11 = 0"


def slovak(number: str) -> str:
    return f"{number} % 11 = 0"


def french(number: str) -> str:
    """Validate the two leading check digits against the nine-digit company number (SIREN)."""
    return f"{number} div {10**9} = (12 + 3 * ({number} % {10**9} % 97)) % 97"


def german(number: str) -> str:
    """Validate the check digit using ISO 7064 MOD 11,10."""
    carry = "10"
    for digit in _digit_exprs(number, 9)[:8]:
        carry = f"(2 * (({digit} + {carry} + 9) % 10 + 1) % 11)"
    return f"(11 - {carry}) % 10 = {number} % 10"


def swedish(number: str) -> str:
    return f"{_luhn_sum_sql(number, 10, first_doubled=1)} % 10 = 0"


def italian(number: str) -> str:
    return f"{_luhn_sum_sql(number, 11, first_doubled=2)} % 10 = 0"


def italian_uncomplemented(number: str) -> str:
    """Compare the check digit with the Luhn sum modulo 10 instead of its ten's complement."""
    return f"{_luhn_sum_sql(f'({number} div 10)', 10, first_doubled=2)} % 10 = {number} % 10"


def belgian(number: str) -> str:
    return f"{number} % 100 = 97 - {number} div 100 % 97"


def belgian_lenient(number: str) -> str:
    """Expect 00 for a checksum of 97, and also accept the checksum of the first nine digits."""
    checksums = ", ".join(
        f"pmod(-({number} div {divisor}), 97)" for divisor in (100, 10)
    )
    return f"{number} % 100 IN ({checksums})"
